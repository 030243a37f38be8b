SELECT topic, partition_no, record_offset, record_ts, source_key, key_text, value_text
FROM kept JOIN decoded USING (topic, partition_no, record_offset)
