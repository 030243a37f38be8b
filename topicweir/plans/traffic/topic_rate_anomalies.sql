WITH counts AS (
    SELECT topic, time_bucket(INTERVAL 5 MINUTE, appended_at) AS bucket_start, count(*) AS n
    FROM committed
    GROUP BY ALL
),
grid AS (
    SELECT topic, unnest(range(
        TIMESTAMP '2024-02-29 23:00', TIMESTAMP '2024-03-01 01:00', INTERVAL 5 MINUTE
    )) AS bucket_start
    FROM (SELECT DISTINCT topic FROM counts)
),
buckets AS (
    SELECT topic, bucket_start, coalesce(n, 0) AS n_records,
           bucket_start < TIMESTAMP '2024-03-01' AS is_training
    FROM grid LEFT JOIN counts USING (topic, bucket_start)
),
usual AS (
    SELECT topic, list(n_records ORDER BY n_records)[6] AS n_usual
    FROM buckets WHERE is_training GROUP BY topic HAVING sum(n_records) > 0
),
spread AS (
    SELECT topic, n_usual, greatest(list_sort(list(abs(n_records - n_usual)))[6], 5) AS n_spread
    FROM buckets JOIN usual USING (topic) WHERE is_training GROUP BY topic, n_usual
)
SELECT topic, bucket_start, n_records, n_usual, n_spread,
       CASE WHEN n_records > n_usual THEN 'flood' ELSE 'stall' END AS anomaly
FROM buckets JOIN spread USING (topic)
WHERE NOT is_training AND abs(n_records - n_usual) > 4 * n_spread
