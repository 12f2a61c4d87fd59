WITH counts AS (
    SELECT date_trunc('month', starttime)::DATE AS trip_month, (load_date - starttime::DATE)::INTEGER AS lag_days,
           count(*) AS trip_count
    FROM (SELECT DISTINCT * FROM bike_trips)
    WHERE starttime IS NOT NULL AND load_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(trip_count) OVER (PARTITION BY trip_month ORDER BY lag_days)
           / sum(trip_count) OVER (PARTITION BY trip_month) AS share_loaded
FROM counts
