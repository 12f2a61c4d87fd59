SELECT start_station_id, end_station_id, count(*) AS approx_trips
FROM bike_trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
