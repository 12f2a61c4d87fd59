WITH stations AS (
    SELECT * FROM bike_stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY seq) = 1
)
SELECT bikeid, starttime, start_station_id, rental_methods, capacity
FROM bike_trips LEFT JOIN stations ON start_station_id::VARCHAR = station_id
