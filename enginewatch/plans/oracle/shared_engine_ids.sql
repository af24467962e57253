SELECT engine_id, list_sort(list(DISTINCT factory_id)) AS factories, count(*) AS readings
FROM decoded WHERE reason IS NULL AND topic IN ('factory_001', 'factory_002')
GROUP BY engine_id
HAVING count(DISTINCT factory_id) >= 2
