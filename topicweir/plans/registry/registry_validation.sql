SELECT entry_id, topic_name, CASE
    WHEN topic_name IS NULL THEN 'null_name'
    WHEN topic_name IN ('.', '..')
        OR NOT regexp_full_match(topic_name, '[A-Za-z0-9._-]{1,249}') THEN 'illegal_name'
    WHEN entry_id > min(entry_id) OVER (PARTITION BY topic_name) THEN 'repeat'
    WHEN topic_name NOT IN (SELECT topic FROM catalog) THEN 'unknown_topic'
    ELSE 'ok' END AS verdict
FROM registry
WHERE removed_at IS NULL
