WITH RECURSIVE touched AS (SELECT DISTINCT txn_id, topic FROM committed WHERE txn_id IS NOT NULL),
ties AS (SELECT DISTINCT a.topic, b.topic AS other FROM touched a JOIN touched b USING (txn_id)),
connected(topic, other) AS (
    SELECT * FROM ties
    UNION
    SELECT c.topic, t.other FROM connected c JOIN ties t ON t.topic = c.other
)
SELECT topic, min(other) AS component, count(*) AS n_topics FROM connected GROUP BY topic
