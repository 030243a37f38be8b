SELECT topic, partition_no, record_offset, record_ts, txn_id FROM readable
