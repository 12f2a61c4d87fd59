WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
), stations AS (
    SELECT * FROM bike_stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY seq) = 1
), points AS (
    SELECT station_id, latitude, longitude FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), routes AS (
    SELECT start_station_id, end_station_id, count(*) AS trip_count,
           median(tripduration::DOUBLE) FILTER (tripduration > 0) AS median_seconds
    FROM trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
)
SELECT routes.*,
       2 * 6371 * asin(sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
       )) AS distance_km
FROM routes
LEFT JOIN points a ON start_station_id::VARCHAR = a.station_id
LEFT JOIN points b ON end_station_id::VARCHAR = b.station_id
