SELECT * FROM bike_trips
