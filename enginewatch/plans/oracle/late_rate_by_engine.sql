SELECT engine_id, count(*) AS readings, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       max(CASE WHEN late THEN (epoch_us(key_clock) + 10000000 - epoch_us("timestamp")) / 1e6 END)
           AS max_lateness_s
FROM (
    SELECT *, coalesce("timestamp" < key_clock, false) AS late
    FROM (SELECT *, max("timestamp") OVER (
                      PARTITION BY engine_id ORDER BY msg_timestamp, topic, "partition", "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS key_clock
          FROM decoded WHERE reason IS NULL AND topic IN ('factory_001', 'factory_002'))
)
GROUP BY engine_id
