WITH breaks AS (
    SELECT source_key, record_ts,
           record_ts - INTERVAL 30 SECOND
               > lag(record_ts) OVER (PARTITION BY source_key ORDER BY record_ts) AS is_break
    FROM countable
),
sessions AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY source_key ORDER BY record_ts) AS number
    FROM breaks
)
SELECT source_key, min(record_ts) AS first_ts, max(record_ts) AS last_ts, count(*) AS n_records
FROM sessions
GROUP BY source_key, number
