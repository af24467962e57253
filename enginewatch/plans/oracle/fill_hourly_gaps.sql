WITH hourly AS (
    SELECT factory_id, engine_id, metric, date_trunc('hour', "timestamp") AS hour, count(*) AS readings,
           avg(value) FILTER (isfinite(value)) AS mean
    FROM (SELECT factory_id, engine_id, "timestamp", temp_air, temp_oil, temp_exhaust, vibration, pressure_1, pressure_2, rpm FROM raw_history)
         UNPIVOT INCLUDE NULLS (value FOR metric IN (temp_air, temp_oil, temp_exhaust, vibration, pressure_1, pressure_2, rpm))
    WHERE "timestamp" IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT factory_id, engine_id, metric, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM hourly GROUP BY factory_id, engine_id, metric
), placed AS (
    SELECT s.*, coalesce(h.readings, 0) AS readings, h.mean, CASE WHEN h.mean IS NOT NULL THEN s.hour END AS known
    FROM series s LEFT JOIN hourly h
      ON s.hour = h.hour AND s.metric = h.metric AND s.factory_id IS NOT DISTINCT FROM h.factory_id
     AND s.engine_id IS NOT DISTINCT FROM h.engine_id
), around AS (
    SELECT *, last_value(mean IGNORE NULLS) OVER earlier AS a, last_value(known IGNORE NULLS) OVER earlier AS at_a,
           first_value(mean IGNORE NULLS) OVER later AS b, first_value(known IGNORE NULLS) OVER later AS at_b
    FROM placed
    WINDOW earlier AS (PARTITION BY factory_id, engine_id, metric ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           later AS (PARTITION BY factory_id, engine_id, metric ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), lines AS (
    SELECT *, coalesce(mean, a + (b - a) * (epoch(hour) - epoch(at_a)) / (epoch(at_b) - epoch(at_a))) AS value FROM around
)
SELECT factory_id, engine_id, hour, max(readings) AS readings,
       max(value) FILTER (metric = 'temp_air') AS temp_air, max(value) FILTER (metric = 'temp_oil') AS temp_oil,
       max(value) FILTER (metric = 'temp_exhaust') AS temp_exhaust, max(value) FILTER (metric = 'vibration') AS vibration,
       max(value) FILTER (metric = 'pressure_1') AS pressure_1, max(value) FILTER (metric = 'pressure_2') AS pressure_2,
       max(value) FILTER (metric = 'rpm') AS rpm,
       list_filter(['temp_air', 'temp_oil', 'temp_exhaust', 'vibration', 'pressure_1', 'pressure_2', 'rpm'],
                   lambda m: list_contains(list(metric) FILTER (mean IS NULL AND value IS NOT NULL), m)) AS filled
FROM lines GROUP BY factory_id, engine_id, hour
