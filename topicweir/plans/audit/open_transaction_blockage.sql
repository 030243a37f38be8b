SELECT b.topic, b.partition_no, open_offset AS blocked_offset, txn_id, producer_id,
       appended_at AS blocked_since,
       (epoch_us((SELECT max(appended_at) FROM records)) - epoch_us(appended_at)) // 1000
           AS blocked_ms,
       (SELECT count(*) FROM committed c
        WHERE c.source_key = r.source_key AND c.record_offset > open_offset) AS n_waiting
FROM blockers b JOIN records r USING (topic, partition_no)
WHERE record_offset = open_offset
