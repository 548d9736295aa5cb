-- Per buying customer as of 2025-01-01, with SQL ntile within active and inactive customers.
WITH o AS (
    SELECT o.order_id, o.customer_id, o.created_at, w.net_revenue
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) o JOIN __revenue_waterfall__ w USING (order_id)
    WHERE o.rn = 1 AND NOT coalesce(o.deleted, false) AND o.paid_at IS NOT NULL AND o.cancelled_at IS NULL
        AND o.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
a AS (
    SELECT customer_id, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
        count(*) AS lifetime_orders, sum(net_revenue) AS lifetime_revenue,
        count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-10-03 00:00:00+00') AS orders_90d,
        coalesce(sum(net_revenue) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-10-03 00:00:00+00'), 0) AS revenue_90d,
        count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-01-02 00:00:00+00') AS orders_365d,
        coalesce(sum(net_revenue) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-01-02 00:00:00+00'), 0) AS revenue_365d
    FROM o GROUP BY customer_id
)
SELECT customer_id, first_order_at, last_order_at, lifetime_orders,
    lifetime_revenue::DECIMAL(18, 2) AS lifetime_revenue, orders_90d, revenue_90d::DECIMAL(18, 2) AS revenue_90d,
    orders_365d, revenue_365d::DECIMAL(18, 2) AS revenue_365d,
    -- exact half-away-from-zero rounding of the mean, in integer cents
    (sign(lifetime_revenue) * ((2 * abs(CAST(lifetime_revenue * 100 AS BIGINT)) + lifetime_orders)
        // (2 * lifetime_orders)) / 100)::DECIMAL(18, 2) AS avg_order_value,
    CAST(date_trunc('month', timezone('UTC', first_order_at)) AS DATE) AS cohort_month,
    orders_365d > 0 AS is_active,
    ntile(100) OVER (PARTITION BY orders_365d > 0 ORDER BY lifetime_revenue, customer_id)::INTEGER AS revenue_percentile
FROM a
