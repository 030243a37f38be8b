WITH patterns AS (
    SELECT *, translate(regexp_replace(name_pattern, '[%_!]', '!\0', 'g'), '*?', '%_') AS pattern
    FROM topic_rules
    WHERE feed_name IS NOT NULL AND effect IN ('include', 'exclude')
),
routes AS (
    SELECT feed_name, topic
    FROM patterns JOIN (SELECT DISTINCT topic FROM committed) ON topic LIKE pattern ESCAPE '!'
    GROUP BY feed_name, topic
    HAVING count(*) FILTER (effect = 'exclude') = 0
)
SELECT feed_name, topic, date_trunc('hour', appended_at) AS hour_start, count(*) AS n_records,
       sum(n_bytes)::BIGINT AS n_bytes, count(DISTINCT partition_no) AS n_partitions
FROM committed LEFT JOIN routes USING (topic)
GROUP BY ALL
