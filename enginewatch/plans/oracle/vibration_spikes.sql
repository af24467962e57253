SELECT id, factory_id, engine_id, "timestamp", vibration, prev_vibration, prev_timestamp
FROM (
    SELECT *, lag(vibration) OVER w AS prev_vibration, lag("timestamp") OVER w AS prev_timestamp
    FROM raw_history WHERE "timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY factory_id, engine_id ORDER BY "timestamp", id)
)
WHERE vibration >= 5.0
