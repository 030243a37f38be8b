SELECT request_id, topic, partition_no, start_offset, stop_offset FROM requested_ranges
