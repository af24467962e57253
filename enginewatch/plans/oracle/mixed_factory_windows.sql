SELECT engine_id, wid AS window_id, count(DISTINCT factory_id) AS factories,
       arg_min(factory_id, struct_pack(t := "timestamp", a := msg_timestamp, b := topic,
                                        c := "partition", d := "offset")) AS first_factory,
       count(*)::INTEGER AS batch_size
FROM (SELECT *, floor((epoch_us("timestamp") - 1735689600000000) / 10000000)::BIGINT AS wid
      FROM decoded WHERE reason IS NULL AND topic IN ('factory_001', 'factory_002'))
GROUP BY engine_id, wid
HAVING count(DISTINCT factory_id) >= 2
