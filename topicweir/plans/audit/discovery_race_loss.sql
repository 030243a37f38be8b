WITH waits AS (
    SELECT topic, partition_no, discovered_at, greatest(min(created_at), min(added_at)) AS wanted_at
    FROM discovered JOIN poll_snapshots USING (topic, partition_no)
    WHERE poll_ts = discovered_at AND discovered_at > (SELECT min(poll_ts) FROM polls)
    GROUP BY ALL
)
SELECT topic, partition_no, discovered_at, wanted_at,
       (epoch_us(discovered_at) - epoch_us(wanted_at)) // 1000 AS wait_ms,
       count(*) FILTER (wanted_at <= appended_at AND appended_at < discovered_at) AS n_lost
FROM waits LEFT JOIN committed USING (topic, partition_no)
GROUP BY ALL
