SELECT factory_id, engine_id, CAST("timestamp" AS DATE) AS day, count(*) AS readings,
       avg(temp_exhaust) AS exhaust_mean, min(temp_exhaust) AS exhaust_min,
       max(temp_exhaust) AS exhaust_max, stddev_samp(temp_exhaust) AS exhaust_stddev,
       avg(vibration) AS vibration_mean, min(vibration) AS vibration_min,
       max(vibration) AS vibration_max, stddev_samp(vibration) AS vibration_stddev
FROM raw_history WHERE "timestamp" IS NOT NULL
GROUP BY ALL
