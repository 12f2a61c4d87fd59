SELECT bikeid, starttime, starttime::DATE AS trip_date FROM bike_trips
