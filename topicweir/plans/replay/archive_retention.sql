WITH newest AS (
    FROM group_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, commit_id DESC) = 1
),
slowest AS (SELECT topic, partition_no, min(committed_offset) AS next_offset FROM newest GROUP BY ALL),
sources AS (
    SELECT topic, partition_no, count(*) AS n_rows,
           min(record_offset) FILTER (
               appended_at >= (SELECT max(appended_at) FROM records) - INTERVAL 1 HOUR
               OR txn_state = 'open' OR record_offset >= next_offset) AS first_kept_offset
    FROM log_rows LEFT JOIN slowest USING (topic, partition_no)
    GROUP BY topic, partition_no
)
SELECT topic, partition_no,
       count(*) FILTER (record_offset >= first_kept_offset) AS n_kept,
       count(*) - n_kept AS n_expired,
       n_rows - count(*) AS n_copies,
       coalesce(sum(n_bytes) FILTER (record_offset >= first_kept_offset), 0)::BIGINT AS kept_bytes,
       first_kept_offset
FROM records JOIN sources USING (topic, partition_no)
GROUP BY topic, partition_no, n_rows, first_kept_offset
