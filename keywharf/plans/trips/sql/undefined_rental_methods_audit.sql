WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
), stations AS (
    SELECT * FROM bike_stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY seq) = 1
)
SELECT start_station_id,
       CASE WHEN start_station_id IS NULL THEN 'no_id'
            WHEN station_id IS NULL THEN 'unknown_station'
            ELSE 'null_value' END AS reason,
       count(*) AS trip_count, min(starttime) AS first_trip, max(starttime) AS last_trip
FROM trips LEFT JOIN stations ON start_station_id::VARCHAR = station_id
WHERE rental_methods IS NULL
GROUP BY ALL
