SELECT topic, count(DISTINCT partition_no) AS n_partitions, count(*) AS n_records,
       sum(n_bytes)::BIGINT AS n_bytes, max(appended_at) AS last_appended_at,
       EXISTS (FROM registry WHERE topic_name = topic) AS in_registry
FROM records
WHERE topic NOT IN (SELECT topic_name FROM poll_listings)
GROUP BY topic
