SELECT topic, "partition", "offset", reason, value
FROM decoded
WHERE topic IN ('factory_001', 'factory_002') AND reason IS NOT NULL
