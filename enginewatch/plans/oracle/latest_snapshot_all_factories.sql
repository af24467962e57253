SELECT factory_id, engine_id, id AS source_id, watermark, avg_temp_air, avg_temp_oil,
       avg_temp_exhaust, avg_vibration, avg_pressure_1, avg_pressure_2, avg_rpm
FROM window_history
QUALIFY row_number() OVER (PARTITION BY factory_id, engine_id
                           ORDER BY watermark DESC NULLS FIRST, id DESC) = 1
