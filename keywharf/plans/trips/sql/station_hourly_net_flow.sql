WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
), ends AS (
    SELECT start_station_id AS station_id, starttime AS moment, true AS leaves FROM trips
    UNION ALL
    SELECT end_station_id, stoptime, false FROM trips
), hourly AS (
    SELECT station_id, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
    FROM ends
    WHERE station_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
)
SELECT *, arrivals - departures AS net_flow,
       (sum(net_flow) OVER (PARTITION BY station_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM hourly
