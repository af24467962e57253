SELECT factory_id, engine_id, CAST("timestamp" AS DATE) AS day, count(*) AS readings,
       count(DISTINCT floor((epoch_us("timestamp") - 1735689600000000) / 10000000)) AS windows_with_data,
       count(DISTINCT floor((epoch_us("timestamp") - 1735689600000000) / 10000000)) / 8640 AS availability
FROM raw_history WHERE "timestamp" IS NOT NULL
GROUP BY ALL
