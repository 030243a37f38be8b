SELECT source_key, date_trunc('second', record_ts) AS window_start, count(*) AS n_elements,
       string_agg(record_offset::VARCHAR, ',' ORDER BY record_offset) AS offsets,
       sum(coalesce(length(value_text), 0))::BIGINT AS value_chars
FROM kept JOIN decoded USING (topic, partition_no, record_offset)
GROUP BY ALL
