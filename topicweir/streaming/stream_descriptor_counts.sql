WITH readers AS (
    SELECT source_descriptor AS d, min(poll_ts) AT TIME ZONE 'UTC' AS opened_at
    FROM descriptor_feed
    GROUP BY source_descriptor
),
ranges AS (
    SELECT topic, partition_no,
           coalesce(d.start_offset, CASE WHEN d.start_time IS NULL
               THEN coalesce(max(record_offset) FILTER (appended_at < opened_at) + 1, 0)
               ELSE min(record_offset) FILTER (record_ts >= d.start_time AT TIME ZONE 'UTC')
               END) AS start_offset,
           coalesce(d.stop_offset,
               min(record_offset) FILTER (record_ts >= d.stop_time AT TIME ZONE 'UTC')) AS stop_offset
    FROM readers JOIN records ON topic = d.topic AND partition_no = d.partition_no
    GROUP BY d, topic, partition_no
)
SELECT source_key, date_trunc('second', record_ts) AS window_start,
       count(*) AS n_elements, count(DISTINCT record_offset) AS n_records
FROM readable JOIN ranges USING (topic, partition_no)
WHERE has_create_time AND record_offset >= start_offset
  AND coalesce(record_offset < stop_offset, true)
GROUP BY ALL
