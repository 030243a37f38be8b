SELECT source_key, date_trunc('second', record_ts) AS window_start,
       'Entry with key ' || source_key || ' has ' || count(*) || ' elements.' AS message
FROM kept
GROUP BY source_key, window_start
