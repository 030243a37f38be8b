WITH observed AS (
    SELECT txn_id, source_key,
           coalesce(record_offset >= start_offset, false)
               AND coalesce(record_offset < open_offset, true) AS is_read
    FROM committed
    LEFT JOIN starts USING (topic, partition_no)
    LEFT JOIN blockers USING (topic, partition_no)
    WHERE txn_id IS NOT NULL
)
SELECT txn_id, count(*) FILTER (is_read) AS n_read, count(*) FILTER (NOT is_read) AS n_missed,
       count(DISTINCT source_key) FILTER (NOT is_read) AS n_missed_sources
FROM observed
GROUP BY txn_id
HAVING n_read > 0 AND n_missed > 0
