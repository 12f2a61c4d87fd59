SELECT 'weather_data' AS topic, country_code AS message_key,
       concat(
           '{"city_name":', coalesce(to_json(city_name), 'null'), ',"country_code":', to_json(country_code),
           ',"lon":', lon, ',"lat":', lat, ',"dt":"', strftime(dt, '%Y-%m-%dT%H:%M:%S.%f'),
           '","weather_desc":', coalesce(to_json(weather_desc), 'null'),
           ',"temp":', coalesce(temp::VARCHAR, 'null'),
           ',"temp_feels_like":', coalesce(temp_feels_like::VARCHAR, 'null'),
           ',"temp_min":', coalesce(temp_min::VARCHAR, 'null'),
           ',"temp_max":', coalesce(temp_max::VARCHAR, 'null'),
           ',"humidity":', coalesce(humidity::VARCHAR, 'null'),
           ',"wind_speed":', coalesce(wind_speed::VARCHAR, 'null'), '}'
       ) AS payload,
       *
FROM stored_weather
