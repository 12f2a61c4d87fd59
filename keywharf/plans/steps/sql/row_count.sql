SELECT 'bike_trips' AS table_name, count(*) AS rows_moved
FROM bike_trips
WHERE starttime >= DATE '2016-08-01' AND starttime < DATE '2016-09-01'
