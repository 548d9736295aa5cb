-- Mean days between consecutive valid orders, overall and per order class.
WITH o AS (
    SELECT *, nullif(upper(regexp_replace(order_type, '^\s+|\s+$', '', 'g')), '') AS ot, CAST(timezone('UTC', created_at) AS DATE) AS d
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
),
g AS (
    SELECT customer_id, ot,
        d - lag(d) OVER (PARTITION BY customer_id ORDER BY created_at, order_id) AS gap,
        row_number() OVER (PARTITION BY customer_id ORDER BY created_at, order_id) AS n
    FROM o
),
cls AS (
    SELECT customer_id, ot, d - lag(d) OVER (PARTITION BY customer_id, ot ORDER BY created_at, order_id) AS gap
    FROM o WHERE ot IN ('SUBSCRIPTION', 'ALC')
),
a AS (
    SELECT customer_id, count(*) AS orders, avg(gap) AS mean_gap_days,
        max(CASE WHEN n = 2 THEN gap END)::INTEGER AS days_to_second
    FROM g GROUP BY customer_id
),
b AS (
    SELECT customer_id, avg(gap) FILTER (WHERE ot = 'SUBSCRIPTION') AS mean_gap_subscription,
        avg(gap) FILTER (WHERE ot = 'ALC') AS mean_gap_alc
    FROM cls GROUP BY customer_id
)
SELECT a.customer_id, a.mean_gap_days, b.mean_gap_subscription, b.mean_gap_alc, a.days_to_second
FROM a LEFT JOIN b USING (customer_id) WHERE a.orders >= 2
