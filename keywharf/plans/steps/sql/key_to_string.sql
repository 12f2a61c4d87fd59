SELECT bikeid, starttime, start_station_id, start_station_id::VARCHAR AS station_id FROM bike_trips
