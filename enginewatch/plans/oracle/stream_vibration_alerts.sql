SELECT topic, "partition", "offset", factory_id, engine_id, "timestamp", vibration
FROM decoded WHERE reason IS NULL AND vibration >= 5.0
