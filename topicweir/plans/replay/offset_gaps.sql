SELECT topic, partition_no, record_offset + 1 AS start_offset,
       lead(record_offset) OVER (PARTITION BY source_key ORDER BY record_offset) AS stop_offset,
       stop_offset - start_offset AS n_missing, txn_id IS NOT NULL AS after_txn
FROM records
QUALIFY n_missing > 0
