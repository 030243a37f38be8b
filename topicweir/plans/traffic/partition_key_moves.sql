WITH ordered AS (
    SELECT *, row_number() OVER history AS place,
           lag(partition_no) OVER history <> partition_no AS is_move
    FROM committed
    WHERE record_key IS NOT NULL
    WINDOW history AS (
        PARTITION BY topic, record_key ORDER BY appended_at, partition_no, record_offset)
)
SELECT topic, hex(record_key) AS key_hex, arg_min(partition_no, place) AS first_partition,
       arg_max(partition_no, place) AS last_partition, count(*) FILTER (is_move) AS n_moves,
       min(appended_at) FILTER (is_move) AS first_move_at
FROM ordered
GROUP BY topic, record_key
HAVING n_moves > 0
