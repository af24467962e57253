SELECT id, original_id, copies
FROM (SELECT id, min(id) OVER g AS original_id, count(*) OVER g AS copies
      FROM window_history
      WINDOW g AS (PARTITION BY factory_id, engine_id, watermark, avg_temp_air, avg_temp_oil,
                   avg_temp_exhaust, avg_vibration, avg_pressure_1, avg_pressure_2, avg_rpm,
                   batch_size))
WHERE id > original_id
