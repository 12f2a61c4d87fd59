WITH rides AS (
    SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id
    FROM bike_trips
    WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
)
SELECT bikeid, row_number() OVER in_order AS ride_number, starttime, stoptime,
       max(stoptime) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
FROM rides
WINDOW in_order AS (PARTITION BY bikeid ORDER BY starttime, stoptime, start_station_id, end_station_id)
QUALIFY starttime < busy_until
