SELECT start_station_name, usertype, count(*) AS trip_count
FROM bike_trips
WHERE start_station_name IS NOT NULL AND usertype IS NOT NULL
GROUP BY ALL
