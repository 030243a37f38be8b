WITH numbered AS (SELECT *, row_number() OVER (ORDER BY poll_ts, poll_id) AS number FROM polls),
listed AS (SELECT DISTINCT number, topic_name FROM poll_listings JOIN numbered USING (poll_id)),
listed_before AS (SELECT number + 1 AS number, topic_name FROM listed),
changes AS (
    SELECT *, 'added' AS change_kind FROM (FROM listed EXCEPT FROM listed_before)
    UNION ALL
    SELECT *, 'removed' FROM (FROM listed_before EXCEPT FROM listed)
)
SELECT poll_id, poll_ts, topic_name, change_kind FROM changes JOIN numbered USING (number)
