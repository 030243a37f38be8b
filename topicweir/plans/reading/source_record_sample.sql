SELECT topic, partition_no, record_offset, value_text,
       count(*) OVER (PARTITION BY source_key) AS n_source
FROM committed JOIN decoded USING (topic, partition_no, record_offset)
QUALIFY row_number() OVER (
    PARTITION BY source_key ORDER BY sha256(source_key || ':' || record_offset)) <= 5
