WITH g AS (
    SELECT *, min(id) OVER (PARTITION BY factory_id, engine_id, "timestamp", temp_air, temp_oil,
                            temp_exhaust, vibration, pressure_1, pressure_2, rpm) AS original_id
    FROM raw_history
)
SELECT factory_id, CAST("timestamp" AS DATE) AS day, count(*) AS readings,
       count(DISTINCT engine_id) AS engines, avg(temp_exhaust) AS mean_exhaust,
       count(*) FILTER (WHERE vibration >= 5.0) AS spikes,
       count(*) FILTER (WHERE temp_air IS NULL OR temp_oil IS NULL OR temp_exhaust IS NULL
                        OR vibration IS NULL OR pressure_1 IS NULL OR pressure_2 IS NULL
                        OR rpm IS NULL) AS null_metric_rows,
       count(*) FILTER (WHERE id > original_id) AS duplicate_rows
FROM g WHERE "timestamp" IS NOT NULL
GROUP BY ALL
