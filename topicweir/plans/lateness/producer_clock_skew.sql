SELECT producer_id, count(*) AS n_records, min(delay_ms) AS min_delay_ms,
       list(delay_ms ORDER BY delay_ms)[(count(*) + 1) // 2] AS median_delay_ms,
       max(delay_ms) AS max_delay_ms, count(*) FILTER (delay_ms < 0) AS n_ahead
FROM records
WHERE has_create_time AND producer_id IS NOT NULL
GROUP BY producer_id
