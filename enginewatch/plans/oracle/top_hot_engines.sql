SELECT row_number() OVER (ORDER BY mean_exhaust DESC, factory_id, engine_id)::INTEGER AS rank,
       factory_id, engine_id, mean_exhaust, readings
FROM (SELECT factory_id, engine_id, avg(temp_exhaust) AS mean_exhaust, count(*) AS readings
      FROM raw_history GROUP BY ALL HAVING avg(temp_exhaust) IS NOT NULL)
ORDER BY mean_exhaust DESC, factory_id, engine_id
LIMIT 10
