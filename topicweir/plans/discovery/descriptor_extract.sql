SELECT poll_ts AT TIME ZONE 'UTC' AS poll_ts, d.topic, d.partition_no,
       d.start_offset, d.start_time AT TIME ZONE 'UTC' AS start_time,
       d.stop_offset, d.stop_time AT TIME ZONE 'UTC' AS stop_time,
       CASE WHEN d.bootstrap_servers IS NOT NULL
            THEN coalesce(array_to_string(d.bootstrap_servers, ','), '') END AS bootstrap_servers
FROM (SELECT poll_ts, source_descriptor AS d FROM descriptor_feed)
WHERE d IS NOT NULL
