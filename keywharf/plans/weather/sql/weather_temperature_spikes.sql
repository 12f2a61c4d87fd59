SELECT country_code, lon, lat, dt, temp,
       median(temp::DECIMAL(6, 3)) OVER nearby AS median_temp, count(*) OVER nearby AS neighbours
FROM stored_weather
WHERE temp IS NOT NULL
WINDOW nearby AS (
    PARTITION BY country_code, lon, lat ORDER BY dt
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY neighbours >= 3 AND abs(temp - median_temp) > 15
