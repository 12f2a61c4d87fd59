WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
), uses AS (
    SELECT start_station_id, start_station_name,
           count(*) AS trip_count, min(starttime) AS first_seen, max(starttime) AS last_seen
    FROM trips
    WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL AND start_station_name IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (
           PARTITION BY start_station_id ORDER BY trip_count DESC, last_seen DESC, start_station_name
       ) = 1 AS is_main,
       count(*) OVER (PARTITION BY start_station_id) AS names_of_id,
       count(*) OVER (PARTITION BY start_station_name) AS ids_of_name
FROM uses
