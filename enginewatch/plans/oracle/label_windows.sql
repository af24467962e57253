SELECT id, engine_id, floor(epoch_us(watermark) / 1e6)::BIGINT AS window_id,
       make_timestamp((1735689600 + 10 * floor(epoch_us(watermark) / 1e6)::BIGINT) * 1000000) AS window_start,
       make_timestamp((1735689610 + 10 * floor(epoch_us(watermark) / 1e6)::BIGINT) * 1000000) AS window_end
FROM window_history
