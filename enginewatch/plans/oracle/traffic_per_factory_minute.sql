SELECT factory_id, date_trunc('minute', "timestamp") AS minute, count(*) AS readings,
       count(DISTINCT engine_id) AS engines
FROM decoded WHERE reason IS NULL
GROUP BY ALL
