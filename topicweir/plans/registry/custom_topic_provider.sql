WITH patterns AS (
    SELECT *, translate(regexp_replace(name_pattern, '[%_!]', '!\0', 'g'), '*?', '%_') AS pattern
    FROM topic_rules
    WHERE feed_name IS NOT NULL AND effect IN ('include', 'exclude')
)
SELECT feed_name, topic, partition_no, min(rule_id) AS rule_id
FROM patterns JOIN catalog ON topic LIKE pattern ESCAPE '!'
GROUP BY ALL
HAVING count(*) FILTER (effect = 'exclude') = 0
