SELECT topic, "partition", "offset", o.p AS original_partition, o.o AS original_offset
FROM (
    SELECT topic, "partition", "offset", msg_timestamp,
           min(struct_pack(t := msg_timestamp, p := "partition", o := "offset"))
               OVER (PARTITION BY topic, value) AS o
    FROM broker_messages
)
WHERE struct_pack(t := msg_timestamp, p := "partition", o := "offset") <> o
