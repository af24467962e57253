SELECT id, original_id, copies
FROM (SELECT id,
             min(id) OVER g AS original_id, count(*) OVER g AS copies
      FROM raw_history
      WINDOW g AS (PARTITION BY factory_id, engine_id, "timestamp", temp_air, temp_oil,
                   temp_exhaust, vibration, pressure_1, pressure_2, rpm))
WHERE id > original_id
