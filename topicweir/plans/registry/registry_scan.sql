SELECT topic_name FROM current_names
