WITH newest AS (
    SELECT * FROM group_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, commit_id DESC) = 1
)
SELECT group_name, topic, partition_no, committed_offset, max(record_offset) + 1 AS end_offset,
       count(*) FILTER (record_offset >= committed_offset) AS n_unread,
       min(appended_at) FILTER (record_offset >= committed_offset) AS oldest_unread_at
FROM newest LEFT JOIN records USING (topic, partition_no)
WHERE committed_offset IS NOT NULL
GROUP BY ALL
