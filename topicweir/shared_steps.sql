WITH
log_rows AS (
    SELECT * REPLACE (
               record_ts AT TIME ZONE 'UTC' AS record_ts,
               appended_at AT TIME ZONE 'UTC' AS appended_at),
           topic || '_' || partition_no AS source_key,
           coalesce(octet_length(record_key), 0)
               + coalesce(octet_length(record_value), 0) AS n_bytes,
           timestamp_type = 0 AND record_ts IS NOT NULL AS has_create_time,
           floor((epoch_us(appended_at) - epoch_us(record_ts)) / 1000)::BIGINT AS delay_ms
    FROM topic_records
),
records AS (SELECT DISTINCT * FROM log_rows),
committed AS (SELECT * FROM records WHERE txn_state = 'committed'),
countable AS (SELECT * FROM committed WHERE has_create_time),
registry AS (
    SELECT * REPLACE (
               added_at AT TIME ZONE 'UTC' AS added_at,
               removed_at AT TIME ZONE 'UTC' AS removed_at),
           coalesce(removed_at AT TIME ZONE 'UTC', 'infinity'::TIMESTAMP) AS listed_until
    FROM topic_registry
),
current_names AS (SELECT * FROM registry WHERE removed_at IS NULL AND topic_name IS NOT NULL),
catalog AS (SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM topic_partitions),
polls AS (SELECT poll_id, poll_ts AT TIME ZONE 'UTC' AS poll_ts FROM registry_polls),

-- Every poll with every registry row that it lists, and then with every partition that it sees.
poll_listings AS (
    SELECT p.*, r.*
    FROM polls p JOIN registry r ON r.added_at <= p.poll_ts AND p.poll_ts < r.listed_until
    WHERE r.topic_name IS NOT NULL
),
poll_snapshots AS (
    SELECT l.poll_id, l.poll_ts, l.added_at, c.*
    FROM poll_listings l JOIN catalog c ON c.topic = l.topic_name AND c.created_at <= l.poll_ts
),
discovered AS (
    SELECT topic, partition_no, min(poll_ts) AS discovered_at FROM poll_snapshots GROUP BY ALL
),
starts AS (
    SELECT topic, partition_no, discovered_at,
           coalesce(max(record_offset) FILTER (appended_at < discovered_at) + 1, 0) AS start_offset
    FROM discovered LEFT JOIN records USING (topic, partition_no)
    GROUP BY topic, partition_no, discovered_at
),
blockers AS (
    SELECT topic, partition_no, min(record_offset) AS open_offset
    FROM records WHERE txn_state = 'open' GROUP BY ALL
),
readable AS (
    SELECT c.* FROM committed c LEFT JOIN blockers USING (topic, partition_no)
    WHERE open_offset IS NULL OR record_offset < open_offset
),
kept AS (
    SELECT r.* FROM readable r JOIN starts USING (topic, partition_no)
    WHERE record_offset >= start_offset AND has_create_time
),

-- Replay requests with their times turned into offsets.
requested_ranges AS (
    SELECT q.request_id, c.topic, c.partition_no,
           coalesce(q.start_offset, CASE WHEN q.start_time IS NOT NULL THEN coalesce(
               min(r.record_offset) FILTER (r.record_ts >= q.start_time AT TIME ZONE 'UTC'),
               max(r.record_offset) + 1, 0) END) AS start_offset,
           coalesce(q.stop_offset, CASE WHEN q.stop_time IS NOT NULL THEN coalesce(
               min(r.record_offset) FILTER (r.record_ts >= q.stop_time AT TIME ZONE 'UTC'),
               max(r.record_offset) + 1, 0) END) AS stop_offset
    FROM replay_requests q
    JOIN catalog c
      ON c.topic = q.topic AND coalesce(q.partition_no, c.partition_no) = c.partition_no
    LEFT JOIN records r ON r.topic = c.topic AND r.partition_no = c.partition_no
    GROUP BY q.request_id, c.topic, c.partition_no,
             q.start_offset, q.start_time, q.stop_offset, q.stop_time
),

-- The committed values that are JSON objects, and their members. json_valid() lets NaN, infinities
-- and trailing commas pass, so those are ruled out separately.
json_objects AS (
    SELECT topic, partition_no, record_offset, appended_at,
           CASE WHEN json_valid(text) THEN text ELSE '{}' END AS text
    FROM (SELECT *, try(decode(record_value)) AS text FROM committed)
    WHERE json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
),
json_members AS (
    SELECT topic, partition_no, record_offset, appended_at, m.key AS field_name,
           arg_max(CASE WHEN m.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(m.type)
                        WHEN m.type = 'VARCHAR' THEN 'string'
                        ELSE 'number' END, m.id) AS json_type
    FROM json_objects, json_each(text) m
    GROUP BY topic, partition_no, record_offset, appended_at, m.key
),

-- Keys and values as text. Their hexadecimal form is cut into the longest beginnings of UTF-8
-- characters, and a piece that is not a whole character becomes U+FFFD.
texts AS (
    SELECT bytes, coalesce(try(decode(bytes)), array_to_string(list_transform(
        regexp_extract_all(hex(bytes), replace(
            '(?:C[2-9A-F]|D.)#?'
            || '|(?:E0[AB].|ED[89].|E[1-9A-CEF]#)#?'
            || '|(?:F0[9AB].|F48.|F[1-3]#)#{0,2}'
            || '|..', '#', '(?:[89AB].)')),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS text
    FROM (SELECT record_key AS bytes FROM records UNION SELECT record_value FROM records)
),
decoded AS (
    SELECT topic, partition_no, record_offset, k.text AS key_text, v.text AS value_text,
           coalesce(encode(k.text) <> k.bytes OR encode(v.text) <> v.bytes, false) AS had_bad_bytes
    FROM records
    LEFT JOIN texts k ON k.bytes = record_key
    LEFT JOIN texts v ON v.bytes = record_value
)
