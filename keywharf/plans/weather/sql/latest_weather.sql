SELECT *, dt < max(dt) OVER () - INTERVAL 24 HOUR AS is_stale
FROM stored_weather
QUALIFY row_number() OVER (PARTITION BY country_code, lon, lat ORDER BY dt DESC) = 1
