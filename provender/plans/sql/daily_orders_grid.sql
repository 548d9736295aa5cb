-- Dense day x site grid of valid orders, first orders and shipping fees.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false)
),
v AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at, order_id) = 1 AS first_order
    FROM o WHERE paid_at IS NOT NULL AND cancelled_at IS NULL
),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
sites AS (SELECT DISTINCT site_id FROM o WHERE site_id IS NOT NULL),
agg AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, site_id, count(*) AS orders, count(*) FILTER (WHERE first_order) AS firsts,
        sum(shipping_fee_cents) AS fees
    FROM v GROUP BY ALL
)
SELECT days.day, sites.site_id, coalesce(agg.orders, 0)::BIGINT AS orders,
    coalesce(agg.firsts, 0)::BIGINT AS first_orders, (coalesce(agg.fees, 0) / 100)::DECIMAL(18, 2) AS shipping_fees
FROM days CROSS JOIN sites LEFT JOIN agg ON agg.day = days.day AND agg.site_id = sites.site_id
