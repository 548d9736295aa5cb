-- Exposed sessions (visitor and Los Angeles date) that saw exactly one variant.
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM web_visits ORDER BY visit_id),
h AS (
    SELECT * FROM v
    WHERE NOT coalesce(contains(lower(user_agent), 'bot') OR starts_with(lower(user_agent), 'python-requests'), false)
      AND NOT coalesce(ip = '100.64.17.9', false)
      AND NOT EXISTS (SELECT 1 FROM memberships m WHERE m.customer_id = v.customer_id AND m.created_at <= v.started_at
                      AND (m.cancelled_at IS NULL OR v.started_at < m.cancelled_at))
),
e AS (SELECT DISTINCT ON (event_id) * FROM web_events WHERE name = 'experiment_assigned' ORDER BY event_id),
x AS (SELECT e.*, json_extract(TRY_CAST(properties AS JSON), '$.experiments') AS m FROM e),
k AS (SELECT event_id, visit_id, occurred_at, unnest(json_keys(m)) AS key, m FROM x WHERE json_type(m) = 'OBJECT'),
ex AS (
    SELECT event_id, visit_id, occurred_at, regexp_replace(key, '^exp_', '') AS experiment,
        json_extract_string(m, '$."' || key || '"') AS variant
    FROM k
),
j AS (
    SELECT ex.*, h.visitor_token, h.customer_id,
        CAST(timezone('America/Los_Angeles', ex.occurred_at) AS DATE) AS session_date
    FROM ex JOIN h USING (visit_id)
)
SELECT experiment, visitor_token, session_date, min(variant) AS variant, min(occurred_at) AS first_exposed_at,
    min(customer_id) AS customer_id
FROM j GROUP BY experiment, visitor_token, session_date
HAVING min(variant) = max(variant)
