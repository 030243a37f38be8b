SELECT topic, partition_no, hex(record_key) AS key_hex, record_offset, value_text
FROM committed JOIN decoded USING (topic, partition_no, record_offset)
WHERE record_key IS NOT NULL
QUALIFY record_offset = max(record_offset) OVER (PARTITION BY source_key, record_key)
    AND record_value IS NOT NULL
