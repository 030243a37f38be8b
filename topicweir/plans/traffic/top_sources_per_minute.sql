WITH seconds AS (
    SELECT source_key, date_trunc('second', record_ts) AS second_start, count(*) AS n
    FROM countable
    GROUP BY ALL
),
minutes AS (
    SELECT date_trunc('minute', second_start) AS minute_start, source_key,
           sum(n)::BIGINT AS n_elements, max(n) AS peak_second
    FROM seconds
    GROUP BY ALL
)
SELECT minute_start,
       (row_number() OVER (PARTITION BY minute_start ORDER BY n_elements DESC, source_key))::INTEGER
           AS place,
       source_key, n_elements, peak_second,
       n_elements / sum(n_elements) OVER (PARTITION BY minute_start) AS share
FROM minutes
QUALIFY place <= 10
