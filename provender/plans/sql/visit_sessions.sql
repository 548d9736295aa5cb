-- Sessions per network address with a plain ordered window over each address.
WITH v AS (
    SELECT DISTINCT ON (visit_id) visit_id, ip, started_at FROM web_visits ORDER BY visit_id
),
g AS (
    SELECT *, CASE WHEN lag(started_at) OVER w IS NULL
                     OR started_at - lag(started_at) OVER w >= INTERVAL 420 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM v WHERE ip IS NOT NULL
    WINDOW w AS (PARTITION BY ip ORDER BY started_at, visit_id)
),
n AS (
    SELECT visit_id, ip,
        sum(new_session) OVER (PARTITION BY ip ORDER BY started_at, visit_id ROWS UNBOUNDED PRECEDING) AS s
    FROM g
)
SELECT visit_id, ip, s::BIGINT AS session_number, ip || '-' || s::VARCHAR AS session_id FROM n
UNION ALL
SELECT visit_id, NULL, NULL, NULL FROM v WHERE ip IS NULL
