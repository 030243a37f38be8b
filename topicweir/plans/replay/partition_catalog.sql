SELECT topic, partition_no, created_at, min(record_offset) AS first_offset,
       max(record_offset) + 1 AS end_offset, count(record_offset) AS n_records
FROM catalog FULL JOIN records USING (topic, partition_no)
GROUP BY ALL
