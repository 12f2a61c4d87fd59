SELECT * FROM bike_trips WHERE date_trunc('month', starttime) = DATE '2016-08-01'
