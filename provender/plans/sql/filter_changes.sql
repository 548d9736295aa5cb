-- Filter leaves added or modified between the before and after states of each change.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM web_events WHERE name = 'filter_changed' ORDER BY event_id),
x AS (
    SELECT event_id, json_extract(TRY_CAST(properties AS JSON), '$.before') AS b,
        json_extract(TRY_CAST(properties AS JSON), '$.after') AS a
    FROM e
),
docs AS (
    SELECT event_id, 'b' AS side, b AS doc FROM x WHERE json_type(b) = 'OBJECT' AND json_type(a) = 'OBJECT'
    UNION ALL
    SELECT event_id, 'a', a FROM x WHERE json_type(b) = 'OBJECT' AND json_type(a) = 'OBJECT'
),
tree AS (SELECT d.event_id, d.side, t.* FROM docs d, json_tree(d.doc) t),
leaves AS (
    SELECT c.event_id, c.side, substring(c.fullkey, 3) AS path, c.type, c.value
    FROM tree c JOIN tree p ON p.event_id = c.event_id AND p.side = c.side AND p.id = c.parent
    WHERE c.type <> 'OBJECT' AND p.type = 'OBJECT'
),
a AS (SELECT * FROM leaves WHERE side = 'a'),
b AS (SELECT * FROM leaves WHERE side = 'b'),
j AS (
    SELECT a.event_id, a.path, a.type AS a_type, a.value AS av, b.type AS b_type, b.value AS bv,
        CASE WHEN b.path IS NULL THEN 'added' WHEN CAST(a.value AS VARCHAR) <> CAST(b.value AS VARCHAR) THEN 'modified' END
            AS change
    FROM a LEFT JOIN b USING (event_id, path)
)
SELECT event_id, path, change,
    CASE WHEN b_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(bv AS DOUBLE) / 100 END AS before_number,
    CASE WHEN a_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(av AS DOUBLE) / 100 END AS after_number,
    CASE WHEN b_type = 'VARCHAR' THEN json_extract_string(bv, '$')
         WHEN b_type IS NOT NULL AND b_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(bv AS VARCHAR) END AS before_text,
    CASE WHEN a_type = 'VARCHAR' THEN json_extract_string(av, '$')
         WHEN a_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(av AS VARCHAR) END AS after_text
FROM j WHERE change IS NOT NULL
