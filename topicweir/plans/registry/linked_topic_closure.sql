WITH RECURSIVE reached(topic, n_hops, root_topic) USING KEY (topic) AS (
    SELECT DISTINCT topic_name, 0, topic_name FROM current_names
    UNION ALL
    SELECT l.to_topic, r.n_hops + 1, min(r.root_topic)
    FROM reached r JOIN topic_links l ON l.from_topic = r.topic
    WHERE l.to_topic NOT IN (SELECT topic FROM recurring.reached)
    GROUP BY ALL
)
SELECT * FROM reached
