WITH w AS (
    SELECT arg_min(factory_id, struct_pack(t := "timestamp", a := msg_timestamp, b := topic,
                                            c := "partition", d := "offset")) AS factory_id,
           engine_id, wid AS window_id, make_timestamp(wid * 1000000) AS watermark,
           avg(temp_air) AS avg_temp_air, avg(temp_oil) AS avg_temp_oil,
           avg(temp_exhaust) AS avg_temp_exhaust, avg(vibration) AS avg_vibration,
           avg(pressure_1) AS avg_pressure_1, avg(pressure_2) AS avg_pressure_2, avg(rpm) AS avg_rpm
    FROM (
        SELECT *, floor((epoch_us("timestamp") - 1735689600000000) / 10000000)::BIGINT AS wid
        FROM (SELECT *, max("timestamp") OVER (
                          PARTITION BY engine_id ORDER BY msg_timestamp, topic, "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS key_clock
              FROM decoded WHERE reason IS NULL AND topic IN ('factory_001', 'factory_002'))
        WHERE NOT coalesce("timestamp" < key_clock, false)
    )
    GROUP BY engine_id, wid
)
SELECT factory_id, engine_id, window_id, watermark, avg_temp_air, avg_temp_oil, avg_temp_exhaust,
       avg_vibration, avg_pressure_1, avg_pressure_2, avg_rpm
FROM w WHERE factory_id = 'factory_001'
QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY window_id DESC) = 1
