SELECT arg_min(factory_id, struct_pack(t := "timestamp", a := msg_timestamp, b := topic,
                                        c := "partition", d := "offset")) AS factory_id,
       engine_id, wid AS window_id,
       make_timestamp((1735689600 + 10 * wid) * 1000000) AS window_start,
       make_timestamp((1735689610 + 10 * wid) * 1000000) AS window_end,
       make_timestamp(wid * 1000000) AS watermark,
       avg(temp_air) AS avg_temp_air, avg(temp_oil) AS avg_temp_oil,
       avg(temp_exhaust) AS avg_temp_exhaust, avg(vibration) AS avg_vibration,
       avg(pressure_1) AS avg_pressure_1, avg(pressure_2) AS avg_pressure_2,
       avg(rpm) AS avg_rpm, count(*)::INTEGER AS batch_size
FROM (SELECT *, floor((epoch_us("timestamp") - 1735689600000000) / 10000000)::BIGINT AS wid
      FROM decoded WHERE reason IS NULL AND topic IN ('factory_001', 'factory_002'))
GROUP BY engine_id, wid
