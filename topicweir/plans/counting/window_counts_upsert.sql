WITH loads AS (
    SELECT source_key, date_trunc('minute', record_ts) AS window_start,
           time_bucket(INTERVAL 30 MINUTE, appended_at) AS load_start, count(*) AS n
    FROM countable
    GROUP BY ALL
)
SELECT source_key, window_start, sum(n)::BIGINT AS n_elements, arg_min(n, load_start) AS n_first,
       count(*) AS n_loads, max(load_start) AS last_load_start
FROM loads
GROUP BY ALL
