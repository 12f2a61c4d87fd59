WITH pauses AS (
    SELECT country_code, lon, lat, lag(dt) OVER (PARTITION BY country_code, lon, lat ORDER BY dt) AS gap_start,
           dt AS gap_end
    FROM stored_weather
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM pauses
WHERE gap_end > gap_start + INTERVAL 6 HOUR
