WITH observations AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM weather_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
)
SELECT response_id, coalesce(list_aggregate(doc->>'$.weather[*].main', 'string_agg', ', '), '') AS weather_desc
FROM observations
