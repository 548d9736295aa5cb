-- Experiment assignments of the 30 days before 2025-01-01 as clean upper-case text.
WITH e AS (
    SELECT DISTINCT ON (event_id) * FROM web_events
    WHERE name = 'experiment_assigned' AND occurred_at >= TIMESTAMPTZ '2024-12-02 00:00:00+00'
        AND occurred_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    ORDER BY event_id
),
x AS (SELECT e.*, json_extract(TRY_CAST(properties AS JSON), '$.experiments') AS m FROM e),
k AS (
    SELECT event_id, unnest(json_keys(m)) AS key, m FROM x WHERE json_type(m) = 'OBJECT'
),
kv AS (
    SELECT event_id, regexp_replace(key, '^exp_', '') AS k,
        coalesce(json_extract_string(m, '$."' || key || '"'), '') AS v FROM k
),
agg AS (
    SELECT event_id, string_agg(k || ':' || v, ',' ORDER BY k) AS txt, count(*) AS n FROM kv GROUP BY event_id
)
SELECT x.event_id, x.visit_id, x.customer_id, x.occurred_at,
    replace(replace(replace(upper(coalesce(agg.txt, '')), '{', ''), '}', ''), '"', '') AS assignments,
    coalesce(agg.n, 0)::INTEGER AS experiment_count
FROM x LEFT JOIN agg USING (event_id)
WHERE json_type(x.m) = 'OBJECT'
