WITH s AS (
    SELECT factory_id, engine_id, avg(temp_exhaust) AS engine_mean,
           stddev_pop(temp_exhaust) AS engine_stddev
    FROM raw_history GROUP BY ALL
)
SELECT id, factory_id, engine_id, "timestamp", temp_exhaust, engine_mean, engine_stddev,
       (temp_exhaust - engine_mean) / engine_stddev AS z
FROM raw_history JOIN s USING (factory_id, engine_id)
WHERE temp_exhaust IS NOT NULL AND engine_stddev > 0
  AND abs((temp_exhaust - engine_mean) / engine_stddev) >= 4.0
