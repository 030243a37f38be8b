WITH messages AS (
    SELECT *, list_filter(headers, lambda h: h.header_key = 'msg-id')[-1].header_value AS id
    FROM committed
)
SELECT topic, partition_no, record_offset, hex(id) AS message_id_hex
FROM messages
QUALIFY id IS NULL OR record_offset = min(record_offset) OVER (PARTITION BY source_key, id)
