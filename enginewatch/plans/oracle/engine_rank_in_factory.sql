SELECT factory_id, engine_id, mean_vibration,
       dense_rank() OVER (PARTITION BY factory_id ORDER BY mean_vibration DESC)::INTEGER AS rank,
       count(*) OVER (PARTITION BY factory_id) AS engines
FROM (SELECT factory_id, engine_id, avg(vibration) AS mean_vibration
      FROM raw_history GROUP BY ALL HAVING avg(vibration) IS NOT NULL)
