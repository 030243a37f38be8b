WITH slides AS (
    SELECT *, date_trunc('minute', appended_at) - to_minutes(unnest(range(5))) AS window_start
    FROM committed
)
SELECT topic, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS n_records,
       sum(n_bytes)::BIGINT AS n_bytes, count(DISTINCT partition_no) AS n_partitions
FROM slides
GROUP BY ALL
