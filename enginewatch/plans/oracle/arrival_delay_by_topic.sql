SELECT topic, count(*) AS accepted, avg(d) AS mean_delay_s, min(d) AS min_delay_s,
       max(d) AS max_delay_s, count(*) FILTER (WHERE d > 10) AS over_10s
FROM (SELECT topic, (epoch_us(msg_timestamp) - epoch_us("timestamp")) / 1e6 AS d
      FROM decoded WHERE reason IS NULL)
GROUP BY topic
