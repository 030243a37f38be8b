WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY record_offset) - 1 AS place
    FROM records
),
runs AS (
    SELECT topic, partition_no, place // 500 AS range_no, min(record_offset) AS start_offset,
           max(record_offset) + 1 AS end_offset, count(*) AS n_records,
           sum(n_bytes)::BIGINT AS n_bytes
    FROM numbered
    GROUP BY ALL
)
SELECT topic, partition_no, range_no, start_offset,
       coalesce(lead(start_offset) OVER (PARTITION BY topic, partition_no ORDER BY range_no),
                end_offset) AS stop_offset,
       n_records, n_bytes
FROM runs
