SELECT entry_id, topic_name,
       (row_number() OVER (ORDER BY topic_name, entry_id))::INTEGER AS list_position,
       greatest(count(*) OVER () - 10000, 0) AS n_cut
FROM current_names
QUALIFY list_position <= 10000
