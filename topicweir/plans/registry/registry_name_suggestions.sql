-- levenshtein() compares bytes, so within each pair every character is first mapped to one byte.
WITH names AS (
    SELECT name, string_split(
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
    )[:length(name)] AS letters
    FROM (SELECT topic_name AS name FROM current_names UNION SELECT topic FROM catalog)
),
topics AS (SELECT * FROM names WHERE name IN (SELECT topic FROM catalog)),
unknown AS (SELECT * FROM names WHERE name NOT IN (SELECT topic FROM catalog)),
pairs AS (
    SELECT u.name AS topic_name, t.name AS topic, u.letters AS typed, t.letters AS meant,
           list_distinct(u.letters || t.letters) AS alphabet
    FROM unknown u JOIN topics t ON abs(length(u.name) - length(t.name)) <= 2
),
distances AS (
    SELECT topic_name, topic, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN typed], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN meant], '')
    )::INTEGER AS n_edits
    FROM pairs
)
SELECT u.name AS topic_name, topic AS suggested_topic, n_edits
FROM unknown u LEFT JOIN distances d ON d.topic_name = u.name AND n_edits <= 2
QUALIFY row_number() OVER (PARTITION BY u.name ORDER BY n_edits, topic) = 1
