WITH arrivals AS (
    SELECT source_key, appended_at,
           max(record_ts) OVER (PARTITION BY source_key ORDER BY appended_at) AS progress
    FROM countable
),
active AS (
    SELECT poll_id, source_key, max(progress) AS progress
    FROM polls JOIN arrivals
      ON appended_at <= poll_ts AND appended_at > poll_ts - INTERVAL 60 SECOND
    GROUP BY ALL
),
observed AS (
    SELECT poll_id, poll_ts, count(source_key) AS n_active, min(progress) AS slowest_ts,
           first(source_key ORDER BY progress, source_key) AS slowest_source
    FROM polls LEFT JOIN active USING (poll_id)
    GROUP BY ALL
)
SELECT *, max(least(poll_ts, slowest_ts)) OVER (ORDER BY poll_ts) AS watermark FROM observed
