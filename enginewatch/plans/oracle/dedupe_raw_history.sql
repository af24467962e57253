SELECT min(id) AS id, factory_id, engine_id, "timestamp", temp_air, temp_oil, temp_exhaust,
       vibration, pressure_1, pressure_2, rpm
FROM raw_history
GROUP BY factory_id, engine_id, "timestamp", temp_air, temp_oil, temp_exhaust, vibration,
         pressure_1, pressure_2, rpm
