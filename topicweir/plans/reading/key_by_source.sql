SELECT source_key, topic, partition_no, record_offset, record_ts FROM records
