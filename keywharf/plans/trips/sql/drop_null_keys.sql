SELECT DISTINCT * FROM bike_trips WHERE start_station_id IS NOT NULL
