WITH RECURSIVE reached(root, topic) AS (
    SELECT topic_name, topic_name FROM registry
    UNION
    SELECT r.root, l.to_topic FROM reached r JOIN topic_links l ON l.from_topic = r.topic
),
found AS (
    SELECT c.topic, c.partition_no, min(l.poll_ts) AS discovered_at
    FROM poll_listings l
    JOIN reached r ON r.root = l.topic_name
    JOIN catalog c ON c.topic = r.topic AND c.created_at <= l.poll_ts
    GROUP BY ALL
),
begun AS (
    SELECT topic, partition_no, discovered_at,
           coalesce(max(record_offset) FILTER (appended_at < discovered_at) + 1, 0) AS start_offset
    FROM found LEFT JOIN records USING (topic, partition_no)
    GROUP BY topic, partition_no, discovered_at
)
SELECT source_key, date_trunc('second', record_ts) AS window_start, discovered_at,
       count(*) AS n_elements,
       string_agg(record_offset::VARCHAR, ',' ORDER BY record_offset) AS offsets
FROM readable JOIN begun USING (topic, partition_no)
WHERE record_offset >= start_offset AND has_create_time
GROUP BY ALL
