SELECT factory_id, engine_id, "timestamp", temp_air, temp_oil, temp_exhaust, vibration,
       pressure_1, pressure_2, rpm
FROM decoded WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY factory_id, engine_id
                           ORDER BY "timestamp" DESC, msg_timestamp DESC, topic DESC,
                                    "partition" DESC, "offset" DESC) = 1
