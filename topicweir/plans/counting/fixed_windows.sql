WITH sized AS (SELECT *, unnest([1, 60, 3600, 86400]) AS window_seconds FROM countable),
placed AS (
    SELECT *, time_bucket(to_seconds(window_seconds), record_ts, TIMESTAMP '1970-01-01') AS start
    FROM sized
)
SELECT window_seconds, source_key, start AS window_start,
       start + to_seconds(window_seconds) AS window_end,
       count(*) AS n_elements, sum(n_bytes)::BIGINT AS n_bytes
FROM placed
GROUP BY ALL
