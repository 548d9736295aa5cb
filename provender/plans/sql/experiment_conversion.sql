-- Sessions, conversions, orders and order value per experiment, variant and day.
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM web_visits ORDER BY visit_id),
o AS (
    SELECT o.order_id, o.customer_id, o.created_at, o.visit_id, w.net_revenue,
        row_number() OVER (PARTITION BY o.customer_id ORDER BY o.created_at, o.order_id) = 1 AS is_first
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) o JOIN __revenue_waterfall__ w USING (order_id)
    WHERE o.rn = 1 AND NOT coalesce(o.deleted, false) AND o.paid_at IS NOT NULL AND o.cancelled_at IS NULL
),
os AS (
    SELECT o.*, v.visitor_token, CAST(timezone('America/Los_Angeles', v.started_at) AS DATE) AS session_date
    FROM o JOIN v USING (visit_id)
),
p AS (SELECT * FROM __experiment_population__),
so AS (SELECT p.experiment, p.variant, p.session_date, p.visitor_token, os.order_id, os.is_first, os.net_revenue
       FROM p JOIN os USING (visitor_token, session_date)),
per_order AS (
    SELECT experiment, variant, session_date, count(*) AS orders, count(*) FILTER (WHERE is_first) AS first_orders,
        avg(net_revenue)::DOUBLE AS aov
    FROM (SELECT DISTINCT experiment, variant, session_date, order_id, is_first, net_revenue FROM so) GROUP BY ALL
),
conv AS (SELECT experiment, variant, session_date, count(DISTINCT visitor_token) AS c FROM so GROUP BY ALL),
sess AS (SELECT experiment, variant, session_date, count(*) AS sessions FROM p GROUP BY ALL)
SELECT sess.experiment, sess.variant, sess.session_date, sessions, coalesce(conv.c, 0)::BIGINT AS converting_sessions,
    coalesce(per_order.orders, 0)::BIGINT AS orders, coalesce(per_order.first_orders, 0)::BIGINT AS first_orders,
    coalesce(conv.c, 0) / sessions AS conversion_rate, per_order.aov
FROM sess LEFT JOIN conv USING (experiment, variant, session_date) LEFT JOIN per_order USING (experiment, variant, session_date)
