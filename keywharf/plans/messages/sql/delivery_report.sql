SELECT topic, sent_at::DATE AS send_date,
       count(*) AS sent, count(*) FILTER (error IS NULL) AS delivered, count(error) AS failed
FROM (SELECT DISTINCT * FROM sent_messages)
GROUP BY ALL
