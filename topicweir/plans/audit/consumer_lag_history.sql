WITH stored AS (
    SELECT DISTINCT * REPLACE (committed_at AT TIME ZONE 'UTC' AS committed_at)
    FROM group_commits
    WHERE committed_offset IS NOT NULL
),
log_ends AS (
    SELECT DISTINCT topic, partition_no, appended_at,
           max(record_offset) OVER (PARTITION BY source_key ORDER BY appended_at) + 1 AS end_offset
    FROM records
)
SELECT commit_id, group_name, s.topic, s.partition_no, committed_at, end_offset,
       end_offset - committed_offset AS lag_offsets,
       greatest(0, lag(committed_offset) OVER (
           PARTITION BY group_name, s.topic, s.partition_no ORDER BY committed_at, commit_id
       ) - committed_offset) AS rewound_by
FROM stored s
ASOF LEFT JOIN log_ends e
  ON e.topic = s.topic AND e.partition_no = s.partition_no AND s.committed_at >= e.appended_at
