WITH rides AS (
    SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id
    FROM bike_trips
    WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
)
SELECT bikeid, row_number() OVER by_time AS ride_number,
       lag(end_station_id) OVER by_time AS from_station_id, start_station_id AS to_station_id,
       lag(stoptime) OVER by_time AS left_at, starttime AS found_at
FROM rides
WINDOW by_time AS (
    PARTITION BY bikeid
    ORDER BY starttime, stoptime NULLS LAST, start_station_id NULLS LAST, end_station_id NULLS LAST
)
QUALIFY from_station_id <> to_station_id
