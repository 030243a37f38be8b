SELECT topic, partition_no, count(*) AS n_records, sum(n_bytes)::BIGINT AS n_bytes,
       min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at
FROM kept
WHERE NOT EXISTS (
    FROM registry
    WHERE topic_name = topic AND added_at <= appended_at AND appended_at < listed_until)
GROUP BY ALL
