WITH names AS (SELECT poll_id, count(*) AS n_names FROM poll_listings GROUP BY ALL),
sizes AS (
    SELECT poll_id, count(*) AS n_descriptors, count(DISTINCT (topic, partition_no)) AS n_sources,
           count(DISTINCT (topic, partition_no)) FILTER (discovered_at = poll_ts) AS n_new
    FROM poll_snapshots JOIN discovered USING (topic, partition_no)
    GROUP BY ALL
)
SELECT poll_id, poll_ts, coalesce(n_names, 0) AS n_names,
       coalesce(n_descriptors, 0) AS n_descriptors, coalesce(n_sources, 0) AS n_sources,
       coalesce(n_new, 0) AS n_new
FROM polls LEFT JOIN names USING (poll_id) LEFT JOIN sizes USING (poll_id)
