WITH delays AS (
    SELECT topic, delay_ms AS delay, appended_at < TIMESTAMP '2024-03-01' AS is_training
    FROM countable
),
fits AS (
    SELECT topic, count(*) FILTER (is_training) AS n_train,
           (list(delay ORDER BY delay) FILTER (is_training))[(95 * n_train + 99) // 100] AS fit
    FROM delays
    GROUP BY ROLLUP (topic)
),
allowed AS (
    SELECT topic, n_train, CASE WHEN n_train >= 50 THEN 'own' ELSE 'pooled' END AS basis,
           greatest(0, CASE WHEN n_train >= 50 THEN fit
                            ELSE (SELECT fit FROM fits WHERE topic IS NULL) END) AS delay_ms
    FROM fits
)
SELECT topic, basis, delay_ms, n_train, count(*) FILTER (NOT is_training) AS n_test,
       count(*) FILTER (NOT is_training AND delay > delay_ms) AS n_test_late
FROM allowed JOIN delays USING (topic)
GROUP BY ALL
