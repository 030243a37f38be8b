SELECT source_key, date_trunc('second', record_ts) AS window_start,
       count(*) FILTER (record_offset >= start_offset) AS n_live,
       count(*) FILTER (record_offset < start_offset) AS n_history,
       count(*) AS n_elements
FROM readable JOIN starts USING (topic, partition_no)
WHERE has_create_time
GROUP BY ALL
