SELECT factory_id, engine_id, min(wid) AS first_window, max(wid) AS last_window,
       count(DISTINCT wid) AS present, max(wid) - min(wid) + 1 - count(DISTINCT wid) AS missing
FROM (SELECT *, floor((epoch_us("timestamp") - 1735689600000000) / 10000000)::BIGINT AS wid
      FROM decoded WHERE reason IS NULL)
GROUP BY factory_id, engine_id
