WITH fields AS (
    SELECT *, row_number() OVER arrival = 1 AS is_new, first(json_type) OVER arrival AS set_type
    FROM json_members
    WHERE json_type <> 'null'
    WINDOW arrival AS (
        PARTITION BY topic, field_name ORDER BY appended_at, partition_no, record_offset)
),
counts AS (
    SELECT o.topic, o.partition_no, o.record_offset,
           count(*) FILTER (is_new) AS n_new, count(*) FILTER (json_type <> set_type) AS n_broken
    FROM json_objects o LEFT JOIN fields USING (topic, partition_no, record_offset)
    GROUP BY ALL
)
SELECT topic, partition_no, record_offset,
       coalesce(n_new, 0) AS n_new_fields, coalesce(n_broken, 0) AS n_conflicts,
       CASE WHEN record_value IS NULL THEN 'no_value'
            WHEN n_broken IS NULL THEN 'unparsed'
            WHEN n_broken > 0 THEN 'type_conflict'
            ELSE 'loaded' END AS verdict
FROM committed LEFT JOIN counts USING (topic, partition_no, record_offset)
