WITH numbered AS (SELECT *, row_number() OVER (ORDER BY poll_ts, poll_id) AS poll_no FROM polls),
found AS (
    SELECT DISTINCT poll_no, topic, partition_no FROM poll_snapshots JOIN numbered USING (poll_id)
),
found_before AS (SELECT poll_no + 1 AS poll_no, topic, partition_no FROM found),
firsts AS (SELECT min(poll_no) AS poll_no, topic, partition_no FROM found GROUP BY ALL),
changes AS (
    SELECT *, 'new' AS change_kind FROM firsts
    UNION ALL SELECT *, 'back' FROM (FROM found EXCEPT FROM found_before EXCEPT FROM firsts)
    UNION ALL SELECT *, 'gone' FROM (FROM found_before EXCEPT FROM found)
)
SELECT poll_id, poll_ts, topic, partition_no, change_kind,
       (SELECT count(*) FROM found f WHERE f.poll_no = n.poll_no) AS n_found,
       (SELECT count(*) FROM firsts f WHERE f.poll_no <= n.poll_no) AS n_reading
FROM changes JOIN numbered n USING (poll_no)
