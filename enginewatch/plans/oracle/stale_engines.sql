WITH e AS (
    SELECT factory_id, engine_id,
           make_timestamp((1735689610 + 10 * floor(epoch_us(watermark) / 1e6)::BIGINT) * 1000000) AS window_end
    FROM window_history WHERE watermark IS NOT NULL
), p AS (
    SELECT factory_id, engine_id, max(window_end) AS last_window_end FROM e GROUP BY ALL
)
SELECT factory_id, engine_id, last_window_end,
       ((epoch_us((SELECT max(window_end) FROM e)) - epoch_us(last_window_end)) // 1000000)::BIGINT AS age_s
FROM p
WHERE (epoch_us((SELECT max(window_end) FROM e)) - epoch_us(last_window_end)) // 1000000 > 60
