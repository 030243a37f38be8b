WITH counts AS (
    SELECT topic, partition_no, count(record_offset) AS n
    FROM catalog LEFT JOIN records USING (topic, partition_no)
    GROUP BY ALL
)
SELECT topic, count(*) AS n_partitions, count(*) FILTER (n = 0) AS n_empty,
       sum(n)::BIGINT AS n_records,
       first(partition_no ORDER BY n DESC, partition_no) AS busiest_partition,
       max(n) / (sum(n) / count(*)) AS skew_ratio
FROM counts
GROUP BY topic
HAVING n_records > 0
