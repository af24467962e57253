SELECT topic, "partition", "offset", engine_id, "timestamp", key_clock,
       coalesce("timestamp" < key_clock, false) AS late
FROM (
    SELECT *, max("timestamp") OVER (
                  PARTITION BY engine_id ORDER BY msg_timestamp, topic, "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS key_clock
    FROM decoded WHERE reason IS NULL AND topic IN ('factory_001', 'factory_002')
)
