SELECT topic, partition_no, discovered_at, start_offset,
       count(*) FILTER (record_offset < start_offset) AS n_skipped
FROM starts LEFT JOIN records USING (topic, partition_no)
GROUP BY ALL
