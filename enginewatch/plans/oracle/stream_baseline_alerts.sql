WITH baseline AS (
    SELECT factory_id, engine_id, metric, avg(value) AS baseline_mean, stddev_pop(value) AS baseline_stddev
    FROM (SELECT factory_id, engine_id, temp_air, temp_oil, temp_exhaust, vibration, pressure_1, pressure_2, rpm FROM raw_history)
         UNPIVOT (value FOR metric IN (temp_air, temp_oil, temp_exhaust, vibration, pressure_1, pressure_2, rpm))
    WHERE isfinite(value)
    GROUP BY ALL HAVING count(*) >= 10 AND min(value) < max(value)
), live AS (
    SELECT * FROM (SELECT topic, "partition", "offset", factory_id, engine_id, "timestamp", temp_air, temp_oil, temp_exhaust, vibration, pressure_1, pressure_2, rpm FROM decoded WHERE reason IS NULL)
         UNPIVOT (value FOR metric IN (temp_air, temp_oil, temp_exhaust, vibration, pressure_1, pressure_2, rpm))
)
SELECT topic, "partition", "offset", factory_id, engine_id, "timestamp", metric, value, baseline_mean, baseline_stddev,
       (value - baseline_mean) / baseline_stddev AS z
FROM live JOIN baseline USING (factory_id, engine_id, metric)
WHERE abs(value - baseline_mean) / baseline_stddev >= 4
