SELECT id,
       CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' ELSE 'null_metric' END AS reason,
       list_filter([CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
                    CASE WHEN temp_air IS NULL THEN 'temp_air' END,
                    CASE WHEN temp_oil IS NULL THEN 'temp_oil' END,
                    CASE WHEN temp_exhaust IS NULL THEN 'temp_exhaust' END,
                    CASE WHEN vibration IS NULL THEN 'vibration' END,
                    CASE WHEN pressure_1 IS NULL THEN 'pressure_1' END,
                    CASE WHEN pressure_2 IS NULL THEN 'pressure_2' END,
                    CASE WHEN rpm IS NULL THEN 'rpm' END], lambda x: x IS NOT NULL) AS null_columns
FROM raw_history
WHERE "timestamp" IS NULL OR temp_air IS NULL OR temp_oil IS NULL OR temp_exhaust IS NULL
   OR vibration IS NULL OR pressure_1 IS NULL OR pressure_2 IS NULL OR rpm IS NULL
