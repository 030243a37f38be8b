SELECT topic, partition_no, record_offset, key_text, value_text, had_bad_bytes FROM decoded
