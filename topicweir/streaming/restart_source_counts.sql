SELECT source_key, date_trunc('second', record_ts) AS window_start, count(*) AS n_elements,
       count(*) FILTER (appended_at < TIMESTAMP '2024-03-01') AS n_before_stop
FROM kept
GROUP BY ALL
