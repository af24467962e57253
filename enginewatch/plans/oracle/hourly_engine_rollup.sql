SELECT factory_id, engine_id, date_trunc('hour', "timestamp") AS hour, count(*) AS readings,
       avg(temp_air) AS avg_temp_air, avg(temp_oil) AS avg_temp_oil,
       avg(temp_exhaust) AS avg_temp_exhaust, avg(vibration) AS avg_vibration,
       avg(pressure_1) AS avg_pressure_1, avg(pressure_2) AS avg_pressure_2, avg(rpm) AS avg_rpm,
       max(temp_exhaust) AS max_temp_exhaust, max(vibration) AS max_vibration
FROM raw_history WHERE "timestamp" IS NOT NULL
GROUP BY ALL
