WITH trips AS (
    SELECT *, count(*) AS copies FROM bike_trips GROUP BY ALL
), judged AS (
    SELECT date_trunc('month', starttime)::DATE AS trip_month, copies,
           starttime IS NOT NULL AND start_station_name IS NOT NULL AND usertype IS NOT NULL AS reported,
           EXISTS (FROM bike_stations WHERE station_id = start_station_id::VARCHAR) AS listed
    FROM trips
)
SELECT trip_month,
       sum(copies)::BIGINT AS rows_read,
       sum(copies - 1)::BIGINT AS copies_removed,
       count(*) FILTER (NOT reported) AS null_group_dropped,
       count(*) FILTER (reported) AS trips_reported,
       count(*) FILTER (reported AND NOT listed) AS trips_unmatched
FROM judged
GROUP BY ALL
