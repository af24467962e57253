SELECT factory_id, engine_id, count(*) AS readings, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamps
FROM raw_history GROUP BY ALL
