WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
), counts AS (
    SELECT starttime::DATE AS trip_date, usertype, start_station_name, count(*) AS trip_count
    FROM trips
    WHERE starttime IS NOT NULL AND start_station_name IS NOT NULL AND usertype IS NOT NULL
    GROUP BY ALL
)
SELECT trip_date, usertype,
       (row_number() OVER (riders ORDER BY trip_count DESC, start_station_name))::INTEGER AS station_rank,
       start_station_name, trip_count,
       trip_count / sum(trip_count) OVER riders AS share
FROM counts
WINDOW riders AS (PARTITION BY trip_date, usertype)
QUALIFY station_rank <= 10
