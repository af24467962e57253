SELECT factory_id, engine_id, count(*) AS points, max(x) - min(x) AS span_hours,
       CASE WHEN max(x) > min(x) THEN regr_slope(temp_exhaust, x) END AS slope_per_hour
FROM (SELECT *, (epoch_us("timestamp") - 1767225600000000) / 3600e6 AS x
      FROM raw_history WHERE "timestamp" IS NOT NULL AND temp_exhaust IS NOT NULL)
GROUP BY ALL
