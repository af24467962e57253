WITH r AS (
    SELECT factory_id, engine_id, "timestamp",
           lag("timestamp") OVER (PARTITION BY factory_id, engine_id ORDER BY "timestamp", id) AS prev
    FROM raw_history WHERE "timestamp" IS NOT NULL
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 60000000
                       THEN 1 ELSE 0 END)
                  OVER (PARTITION BY factory_id, engine_id ORDER BY "timestamp"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM r
), g AS (
    SELECT factory_id, engine_id, session_no, min("timestamp") AS session_start,
           max("timestamp") AS session_end, count(*) AS readings
    FROM s GROUP BY ALL
)
SELECT factory_id, engine_id, session_start, session_end, readings,
       floor((epoch_us(session_start) - epoch_us(lag(session_end) OVER (
           PARTITION BY factory_id, engine_id ORDER BY session_start))) / 1e6)::BIGINT AS gap_before_s
FROM g
