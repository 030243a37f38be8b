WITH arrivals AS (
    SELECT source_key, appended_at,
           max(record_ts) OVER (PARTITION BY source_key ORDER BY appended_at) AS progress
    FROM countable
),
active AS (
    SELECT poll_ts, source_key, max(progress) AS progress
    FROM polls JOIN arrivals
      ON appended_at <= poll_ts AND appended_at > poll_ts - INTERVAL 60 SECOND
    GROUP BY ALL
),
watermarks AS (
    SELECT poll_ts, least(poll_ts, min(progress)) AS watermark
    FROM polls LEFT JOIN active USING (poll_ts)
    GROUP BY poll_ts
),
windowed AS (SELECT *, date_trunc('second', record_ts) AS window_start FROM countable),
firings AS (
    SELECT window_start, min(poll_ts) AS fired_at
    FROM (SELECT DISTINCT window_start FROM windowed)
    LEFT JOIN watermarks ON watermark >= window_start + INTERVAL 1 SECOND
    GROUP BY ALL
)
SELECT source_key, window_start, fired_at,
       count(*) - count(*) FILTER (appended_at > fired_at) AS n_elements,
       count(*) FILTER (appended_at > fired_at) AS n_dropped
FROM windowed JOIN firings USING (window_start)
GROUP BY ALL
