-- Every broker message with its first reject reason (null when accepted)
-- and the decoded reading.  A value is accepted when it is UTF-8 text of a
-- JSON string whose content is a JSON object with string ids of at most 15
-- characters, a y-M-d H:m:s timestamp naming a real time, and seven JSON
-- number metrics.
WITH m AS (
    SELECT topic, "partition", "offset", msg_timestamp, value,
           TRY(decode(value)) AS txt
    FROM broker_messages
), o AS (
    SELECT *,
           CASE WHEN txt IS NOT NULL AND json_valid(txt)
                     AND json_type(txt::JSON) = 'VARCHAR'
                     AND regexp_matches(txt, '^[ \t\n\r]*".*"[ \t\n\r]*$', 's')
                THEN json_extract_string(txt::JSON, '$') END AS inner_txt
    FROM m
), j AS (
    SELECT *,
           CASE WHEN inner_txt IS NOT NULL AND json_valid(inner_txt)
                     AND json_type(inner_txt::JSON) = 'OBJECT'
                THEN inner_txt::JSON END AS obj
    FROM o
), f AS (
    SELECT *,
           json_type(obj, '$.factory_id') AS t_factory,
           json_type(obj, '$.engine_id') AS t_engine,
           json_type(obj, '$.timestamp') AS t_ts,
           json_extract_string(obj, '$.factory_id') AS s_factory,
           json_extract_string(obj, '$.engine_id') AS s_engine,
           json_extract_string(obj, '$.timestamp') AS s_ts,
           [json_type(obj, '$.' || k) FOR k IN ['temp_air', 'temp_oil', 'temp_exhaust', 'vibration',
                                               'pressure_1', 'pressure_2', 'rpm']] AS t_metrics
    FROM j
), t AS (
    SELECT *,
           CASE WHEN t_ts = 'VARCHAR'
                     AND regexp_matches(s_ts, '^\d{4}-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12]\d|0[1-9]|[1-9])[ \t\n\r\f\x0B]+(2[0-3]|[01]\d|\d):([0-5]\d|\d):([0-5]\d|\d)$')
                THEN try_strptime(regexp_replace(s_ts, '[ \t\n\r\f\x0B]+', ' ', 'g'), '%Y-%m-%d %H:%M:%S')
           END AS ts
    FROM f
)
SELECT topic, "partition", "offset", msg_timestamp, value,
       CASE
           WHEN txt IS NULL THEN 'not_utf8'
           WHEN obj IS NULL THEN 'not_json'
           WHEN t_factory IS DISTINCT FROM 'VARCHAR' OR t_engine IS DISTINCT FROM 'VARCHAR'
                OR length(s_factory) > 15 OR length(s_engine) > 15 THEN 'bad_id'
           WHEN ts IS NULL THEN 'bad_timestamp'
           WHEN NOT list_bool_and([coalesce(x IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
                                   FOR x IN t_metrics]) THEN 'bad_metric'
       END AS reason,
       s_factory AS factory_id, s_engine AS engine_id, ts AS "timestamp",
       json_extract(obj, '$.temp_air')::DOUBLE AS temp_air,
       json_extract(obj, '$.temp_oil')::DOUBLE AS temp_oil,
       json_extract(obj, '$.temp_exhaust')::DOUBLE AS temp_exhaust,
       json_extract(obj, '$.vibration')::DOUBLE AS vibration,
       json_extract(obj, '$.pressure_1')::DOUBLE AS pressure_1,
       json_extract(obj, '$.pressure_2')::DOUBLE AS pressure_2,
       json_extract(obj, '$.rpm')::DOUBLE AS rpm
FROM t
