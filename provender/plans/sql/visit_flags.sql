-- Per visit: bot, internal, prior-order, prospect, bounce, engaged and duration flags.
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM web_visits ORDER BY visit_id),
e AS (SELECT DISTINCT ON (event_id) * FROM web_events WHERE visit_id IS NOT NULL ORDER BY event_id),
a AS (
    SELECT visit_id, count(*) AS events, count(*) FILTER (WHERE name = '$view') AS pv,
        count(*) FILTER (WHERE name = '$click') AS clicks, count(*) FILTER (WHERE name = 'added_to_cart') AS carts,
        count(*) FILTER (WHERE name = 'started_checkout') AS checkouts,
        count(*) FILTER (WHERE name = 'completed_order') AS orders,
        max(CASE WHEN name = 'scrolled' AND json_type(TRY_CAST(properties AS JSON), '$.depth') IN ('BIGINT', 'UBIGINT')
                 THEN json_extract(TRY_CAST(properties AS JSON), '$.depth')::BIGINT END) AS scroll,
        min(occurred_at) AS f, max(occurred_at) AS l
    FROM e GROUP BY visit_id
),
fv AS (
    SELECT customer_id, min(created_at) AS first_valid FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
    GROUP BY customer_id
)
SELECT v.visit_id,
    coalesce(contains(lower(v.user_agent), 'bot') OR starts_with(lower(v.user_agent), 'python-requests'), false) AS is_bot,
    coalesce(v.ip = '100.64.17.9', false) AS is_internal,
    coalesce(fv.first_valid < v.started_at, false) AS prior_order,
    NOT coalesce(fv.first_valid < v.started_at, false) AS is_prospect,
    coalesce(a.events, 0) = 1 AS bounce,
    coalesce(a.pv, 0) >= 2 OR coalesce(a.clicks, 0) >= 2 OR coalesce(a.scroll >= 25, false) OR coalesce(a.carts, 0) > 0
        OR coalesce(a.checkouts, 0) > 0 OR coalesce(a.orders, 0) > 0 AS engaged,
    CAST(floor((epoch_us(a.l) - epoch_us(a.f)) / 1000000) AS BIGINT) AS duration_seconds
FROM v LEFT JOIN a USING (visit_id) LEFT JOIN fv ON fv.customer_id = v.customer_id
