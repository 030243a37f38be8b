SELECT topic, partition_no, record_offset, record_ts, count(*) AS n_requests
FROM readable JOIN requested_ranges USING (topic, partition_no)
WHERE (start_offset IS NULL OR record_offset >= start_offset)
  AND (stop_offset IS NULL OR record_offset < stop_offset)
GROUP BY ALL
