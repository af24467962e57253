SELECT factory_id, engine_id, wid AS window_id,
       make_timestamp((1735689600 + 60 * wid) * 1000000) AS window_start,
       make_timestamp((1735689660 + 60 * wid) * 1000000) AS window_end,
       avg(temp_air) AS avg_temp_air, avg(temp_oil) AS avg_temp_oil,
       avg(temp_exhaust) AS avg_temp_exhaust, avg(vibration) AS avg_vibration,
       avg(pressure_1) AS avg_pressure_1, avg(pressure_2) AS avg_pressure_2,
       avg(rpm) AS avg_rpm, count(*)::INTEGER AS batch_size
FROM (SELECT *, floor((epoch_us("timestamp") - 1735689600000000) / 60000000)::BIGINT AS wid
      FROM decoded WHERE reason IS NULL)
GROUP BY factory_id, engine_id, wid
