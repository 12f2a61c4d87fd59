WITH observations AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM weather_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
)
SELECT response_id, (doc->>'dt')::BIGINT AS dt, make_timestamp(dt * 1000000) AS observed_at FROM observations
