SELECT topic,
       CASE WHEN start_offset IS NULL THEN 'undiscovered'
            WHEN record_offset < start_offset THEN 'before_start'
            WHEN txn_state <> 'committed' THEN 'uncommitted'
            WHEN open_offset < record_offset THEN 'blocked'
            WHEN NOT has_create_time THEN 'no_create_time'
            ELSE 'counted' END AS fate,
       count(DISTINCT (partition_no, record_offset)) AS n_records,
       count(*) - count(DISTINCT (partition_no, record_offset)) AS n_copies
FROM log_rows
LEFT JOIN starts USING (topic, partition_no)
LEFT JOIN blockers USING (topic, partition_no)
GROUP BY ALL
