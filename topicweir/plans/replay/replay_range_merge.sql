WITH ranges AS (
    SELECT topic, partition_no, coalesce(start_offset, 0) AS start, stop_offset AS stop
    FROM replay_requests
    WHERE topic IS NOT NULL AND partition_no IS NOT NULL
      AND start_time IS NULL AND stop_time IS NULL AND (stop IS NULL OR stop > start)
),
heads AS (
    SELECT DISTINCT topic, partition_no, start FROM ranges r
    WHERE NOT EXISTS (
        FROM ranges e
        WHERE e.topic = r.topic AND e.partition_no = r.partition_no
          AND e.start < r.start AND (e.stop IS NULL OR e.stop >= r.start))
)
SELECT r.topic, r.partition_no, h.start AS start_offset,
       CASE WHEN count(stop) = count(*) THEN max(stop) END AS stop_offset, count(*) AS n_requests
FROM ranges r
ASOF JOIN heads h ON h.topic = r.topic AND h.partition_no = r.partition_no AND r.start >= h.start
GROUP BY r.topic, r.partition_no, h.start
