SELECT bikeid, starttime, count(*) AS versions,
       list_filter([
           if(count(DISTINCT [stoptime]) > 1, 'stoptime', NULL),
           if(count(DISTINCT [tripduration]) > 1, 'tripduration', NULL),
           if(count(DISTINCT [start_station_id]) > 1, 'start_station_id', NULL),
           if(count(DISTINCT [start_station_name]) > 1, 'start_station_name', NULL),
           if(count(DISTINCT [end_station_id]) > 1, 'end_station_id', NULL),
           if(count(DISTINCT [end_station_name]) > 1, 'end_station_name', NULL),
           if(count(DISTINCT [usertype]) > 1, 'usertype', NULL),
           if(count(DISTINCT [birth_year]) > 1, 'birth_year', NULL),
           if(count(DISTINCT [load_date]) > 1, 'load_date', NULL)
       ], lambda differing: differing IS NOT NULL) AS differing_columns
FROM (SELECT DISTINCT * FROM bike_trips)
WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
GROUP BY bikeid, starttime
HAVING versions > 1
