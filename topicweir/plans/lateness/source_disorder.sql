WITH scanned AS (
    SELECT *, epoch_us(max(record_ts) OVER (PARTITION BY source_key ORDER BY record_offset))
              - epoch_us(record_ts) AS behind
    FROM countable
)
SELECT topic, partition_no, count(*) AS n_records, count(*) FILTER (behind > 0) AS n_out_of_order,
       max(behind) // 1000 AS max_behind_ms,
       first(record_offset ORDER BY behind DESC, record_offset) FILTER (behind > 0) AS worst_offset
FROM scanned
GROUP BY ALL
