WITH stored AS (
    SELECT topic, partition_no, committed_offset
    FROM group_commits JOIN discovered USING (topic, partition_no)
    WHERE group_name = 'window-counter' AND committed_at AT TIME ZONE 'UTC' < discovered_at
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_no ORDER BY committed_at DESC, commit_id DESC) = 1
),
firsts AS (
    SELECT topic, partition_no, min(record_offset) AS first_offset FROM records GROUP BY ALL
),
chosen AS (
    SELECT topic, partition_no,
           coalesce(committed_offset BETWEEN first_offset AND start_offset, false) AS is_usable,
           CASE WHEN is_usable THEN committed_offset ELSE start_offset END AS chosen_offset
    FROM starts
    LEFT JOIN stored USING (topic, partition_no)
    LEFT JOIN firsts USING (topic, partition_no)
)
SELECT topic, partition_no, chosen_offset AS start_offset,
       CASE WHEN is_usable THEN 'committed' ELSE 'latest' END AS start_rule,
       count(*) FILTER (record_offset >= chosen_offset) AS n_records
FROM chosen LEFT JOIN readable USING (topic, partition_no)
GROUP BY ALL
