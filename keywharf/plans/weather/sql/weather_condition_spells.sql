WITH paused AS (
    SELECT *, coalesce(dt > lag(dt) OVER by_time + INTERVAL 6 HOUR, false) AS after_pause
    FROM stored_weather
    WINDOW by_time AS (PARTITION BY country_code, lon, lat ORDER BY dt)
), numbered AS (
    -- A long pause skips a number, just as an observation without the label does.
    SELECT *, sum(1 + after_pause::INTEGER) OVER (PARTITION BY country_code, lon, lat ORDER BY dt) AS step
    FROM paused
), labelled AS (
    SELECT *, step - row_number() OVER (PARTITION BY country_code, lon, lat, label ORDER BY dt) AS spell
    FROM (SELECT *, unnest(list_distinct(string_split(weather_desc, ', '))) AS label FROM numbered)
    WHERE label <> ''
)
SELECT country_code, lon, lat, label, min(dt) AS spell_start, max(dt) AS spell_end, count(*) AS observations
FROM labelled
GROUP BY country_code, lon, lat, label, spell
