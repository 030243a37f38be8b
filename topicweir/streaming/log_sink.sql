SELECT 'Entry with key ' || source_key || ' has ' || count(*) || ' elements.' AS message
FROM countable
GROUP BY source_key, date_trunc('second', record_ts)
