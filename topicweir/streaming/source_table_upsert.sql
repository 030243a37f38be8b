SELECT topic, partition_no, min(poll_ts) AS first_seen_at, max(poll_ts) AS last_seen_at,
       count(DISTINCT poll_id) AS n_polls,
       max(poll_ts) = (SELECT max(poll_ts) FROM polls) AS seen_by_last_poll
FROM poll_snapshots
GROUP BY topic, partition_no
