SELECT topic, date_trunc('minute', msg_timestamp) AS minute, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM decoded
GROUP BY ALL
