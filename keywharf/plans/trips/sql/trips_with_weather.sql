WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
), stations AS (
    SELECT * FROM bike_stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY seq) = 1
), points AS (
    SELECT station_id, latitude, longitude FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), distances AS (
    SELECT station_id, country_code, lon, lat,
           round(2 * 6371 * asin(sqrt(
               sin(radians(lat - latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ** 2
           )), 9) AS km
    FROM points JOIN (SELECT DISTINCT country_code, lon, lat FROM stored_weather) ON abs(lat - latitude) < 1
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
), closest AS (
    SELECT * FROM distances
    WHERE km <= 25
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY km, country_code, lon, lat) = 1
), timed AS (
    SELECT t.*, w.dt
    FROM (FROM trips LEFT JOIN closest ON start_station_id::VARCHAR = station_id) t
    ASOF LEFT JOIN stored_weather w
        ON t.country_code = w.country_code AND t.lon = w.lon AND t.lat = w.lat AND t.starttime >= w.dt
)
SELECT starttime, bikeid, start_station_id, usertype, w.dt AS observed_at, weather_desc, temp, wind_speed
FROM timed t LEFT JOIN stored_weather w
    ON t.country_code = w.country_code AND t.lon = w.lon AND t.lat = w.lat AND t.dt = w.dt
    AND t.starttime <= w.dt + INTERVAL 3 HOUR
