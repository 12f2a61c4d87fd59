WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
), counts AS (
    SELECT start_station_id, starttime::DATE AS trip_date, count(*) AS trip_count
    FROM trips
    WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT start_station_id,
           unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date
    FROM counts
    GROUP BY start_station_id
), filled AS (
    SELECT start_station_id, trip_date, coalesce(trip_count, 0) AS trip_count
    FROM calendar LEFT JOIN counts USING (start_station_id, trip_date)
)
SELECT *,
       (sum(trip_count) OVER (by_day ROWS 6 PRECEDING))::BIGINT AS trips_7d,
       trip_count - lag(trip_count, 7) OVER by_day AS week_change
FROM filled
WINDOW by_day AS (PARTITION BY start_station_id ORDER BY trip_date)
