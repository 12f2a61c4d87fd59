WITH readings AS (
    SELECT *, dt::DATE AS obs_date,
           count(*) OVER (PARTITION BY country_code, lon, lat, dt::DATE, weather_desc) AS alike
    FROM stored_weather
)
SELECT country_code, lon, lat, obs_date, count(*) AS observations,
       min(temp_min) AS low_temp, max(temp_max) AS high_temp,
       (round(sum((temp * 100)::BIGINT) / count(temp))::BIGINT * 0.01)::DECIMAL(5, 2) AS mean_temp,
       max(wind_speed) AS max_wind_speed,
       first(weather_desc ORDER BY alike DESC, weather_desc) FILTER (weather_desc <> '') AS main_desc
FROM readings
GROUP BY ALL
