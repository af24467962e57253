SELECT factory_id, engine_id,
       count(*) FILTER (WHERE rpm IS NOT NULL AND temp_exhaust IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE rpm IS NOT NULL AND temp_exhaust IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN temp_exhaust IS NOT NULL THEN rpm END) > 0
                 AND var_pop(CASE WHEN rpm IS NOT NULL THEN temp_exhaust END) > 0
            THEN corr(rpm, temp_exhaust) END AS corr
FROM raw_history GROUP BY ALL
