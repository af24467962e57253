WITH clean AS (
  SELECT DISTINCT * EXCLUDE (id), floor((epoch_us("timestamp") - 1735689600000000) / 10000000)::BIGINT AS window_id
  FROM raw_history
  WHERE length(factory_id) <= 15 AND length(engine_id) <= 15 AND "timestamp" IS NOT NULL AND temp_air IS NOT NULL
    AND temp_oil IS NOT NULL AND temp_exhaust IS NOT NULL AND vibration IS NOT NULL AND pressure_1 IS NOT NULL
    AND pressure_2 IS NOT NULL AND rpm IS NOT NULL),
recomputed AS (
  SELECT factory_id, engine_id, window_id, avg(temp_air) AS avg_temp_air, avg(temp_oil) AS avg_temp_oil,
    avg(temp_exhaust) AS avg_temp_exhaust, avg(vibration) AS avg_vibration, avg(pressure_1) AS avg_pressure_1,
    avg(pressure_2) AS avg_pressure_2, avg(rpm) AS avg_rpm, count(*)::INTEGER AS batch_size, 'raw' AS source
  FROM clean GROUP BY ALL),
stored AS (
  SELECT factory_id, engine_id, floor(epoch_us(watermark) / 1000000)::BIGINT AS window_id, avg_temp_air, avg_temp_oil,
    avg_temp_exhaust, avg_vibration, avg_pressure_1, avg_pressure_2, avg_rpm, batch_size, 'stored' AS source
  FROM window_history WHERE watermark IS NOT NULL AND length(factory_id) <= 15 AND length(engine_id) <= 15
  QUALIFY row_number() OVER (PARTITION BY factory_id, engine_id, window_id ORDER BY id DESC) = 1),
merged AS (
  SELECT * FROM recomputed UNION ALL SELECT * FROM stored ANTI JOIN recomputed USING (factory_id, engine_id, window_id))
SELECT *, row_number() OVER (ORDER BY window_id, factory_id, engine_id) - 1 AS id,
  make_timestamp((1735689600 + 10 * window_id) * 1000000) AS window_start,
  make_timestamp((1735689610 + 10 * window_id) * 1000000) AS window_end,
  make_timestamp(window_id * 1000000) AS watermark
FROM merged
