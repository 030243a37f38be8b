SELECT source_key, date_trunc('second', record_ts) AS window_start,
       date_trunc('second', record_ts) + INTERVAL 1 SECOND AS window_end, count(*) AS n_elements
FROM readable
WHERE has_create_time
GROUP BY ALL
