SELECT topic, field_name, json_type, count(*) AS n_records,
       min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at
FROM json_members
GROUP BY ALL
