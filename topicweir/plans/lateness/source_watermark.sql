WITH progress AS (
    SELECT topic, partition_no, max(record_ts) AS progress_ts,
           (SELECT max(poll_ts) FROM polls) AS last_poll
    FROM countable
    GROUP BY topic, partition_no
)
SELECT topic, partition_no, progress_ts,
       floor((epoch_us(last_poll) - epoch_us(progress_ts)) / 1000)::BIGINT AS lag_ms,
       least(min(progress_ts) OVER (), last_poll) AS job_watermark,
       progress_ts = min(progress_ts) OVER () AS is_slowest
FROM progress
