WITH counts AS (
    SELECT topic, date_trunc('minute', appended_at) AS minute_start, count(*) AS n
    FROM committed
    GROUP BY ALL
),
minutes AS (
    SELECT topic, unnest(generate_series(
        min(minute_start), (SELECT max(minute_start) FROM counts), INTERVAL 1 MINUTE
    )) AS minute_start
    FROM counts
    GROUP BY topic
)
SELECT topic, minute_start, coalesce(n, 0) AS n_records,
       avg(coalesce(n, 0)) OVER (in_order ROWS 4 PRECEDING) AS mean_5,
       date_diff('minute', max(minute_start) FILTER (n > 0) OVER in_order, minute_start)
           AS silent_minutes
FROM minutes LEFT JOIN counts USING (topic, minute_start)
WINDOW in_order AS (PARTITION BY topic ORDER BY minute_start)
