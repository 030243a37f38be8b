WITH fronts AS (
    SELECT topic, date_trunc('second', record_ts) + INTERVAL 1 SECOND AS window_end,
           max(record_ts) OVER (
               ORDER BY epoch_us(appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS front
    FROM countable
    WHERE record_ts <= appended_at + INTERVAL 60 SECOND
)
SELECT topic, delay_seconds, count(*) AS n_records,
       count(*) FILTER (window_end <= front - to_seconds(delay_seconds)) AS n_late
FROM (SELECT *, unnest([0, 1, 5, 30, 60, 300, 3600]) AS delay_seconds FROM fronts)
GROUP BY ALL
