SELECT entry_id, topic, partition_no, created_at
FROM current_names JOIN catalog ON topic = topic_name
