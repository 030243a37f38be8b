SELECT topic, partition_no, record_offset,
       CASE WHEN timestamp_type <> 0 THEN 'wrong_type'
            WHEN record_ts IS NULL THEN 'no_time'
            ELSE 'ok' END AS verdict,
       CASE WHEN has_create_time THEN record_ts END AS event_ts
FROM records
