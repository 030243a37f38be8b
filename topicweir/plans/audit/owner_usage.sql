WITH charged AS (
    SELECT owner_team, topic, appended_at, n_bytes
    FROM committed JOIN registry
      ON topic_name = topic AND added_at <= appended_at AND appended_at < listed_until
    QUALIFY row_number() OVER (
        PARTITION BY source_key, record_offset ORDER BY added_at DESC, entry_id DESC) = 1
)
SELECT owner_team, date_trunc('hour', appended_at) AS hour_start, count(DISTINCT topic) AS n_topics,
       count(*) AS n_records, sum(n_bytes)::BIGINT AS n_bytes
FROM charged
GROUP BY ALL
