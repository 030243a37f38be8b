SELECT topic, partition_no, discovered_at, min(poll_id) AS poll_id
FROM discovered JOIN polls ON poll_ts = discovered_at
GROUP BY ALL
