WITH usable AS (
    SELECT *, floor(epoch_us(appended_at) / 600e6) AS span_no,
           date_trunc('second', record_ts) AS window_start
    FROM countable
    WHERE record_ts <= appended_at + INTERVAL 60 SECOND
),
spans AS (
    SELECT span_no,
           max(max(record_ts)) OVER (ORDER BY span_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 60 SECOND AS watermark_before,
           max(max(record_ts)) OVER () - INTERVAL 60 SECOND AS last_watermark
    FROM usable
    GROUP BY span_no
)
SELECT source_key, window_start, count(*) AS n_elements
FROM usable JOIN spans USING (span_no)
WHERE window_start + INTERVAL 1 SECOND <= last_watermark
  AND coalesce(window_start + INTERVAL 1 SECOND > watermark_before, true)
GROUP BY ALL
