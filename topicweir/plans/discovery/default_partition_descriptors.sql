SELECT topic_name AS topic, 0 AS partition_no,
       NULL::BIGINT AS start_offset, NULL::TIMESTAMP AS start_time,
       NULL::BIGINT AS stop_offset, NULL::TIMESTAMP AS stop_time,
       NULL::VARCHAR AS bootstrap_servers
FROM current_names
