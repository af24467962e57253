SELECT id, factory_id, engine_id, "timestamp",
       avg(vibration) OVER w AS trailing_mean, count(vibration) OVER w AS trailing_count
FROM raw_history WHERE "timestamp" IS NOT NULL
WINDOW w AS (PARTITION BY factory_id, engine_id ORDER BY "timestamp"
             RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW)
