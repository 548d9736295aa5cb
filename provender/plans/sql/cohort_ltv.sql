-- Valid orders of known members with cohort ages and revenue without new-member and loyalty discounts.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
),
fs AS (SELECT customer_id, min(created_at) AS first_sub FROM memberships GROUP BY customer_id),
x AS (
    SELECT o.order_id, o.customer_id, o.created_at, m.created_at AS signed_up, fs.first_sub,
        w.net_revenue, w.new_member, w.loyalty_item, w.loyalty_order,
        CAST(timezone('UTC', o.created_at) AS DATE) AS od, CAST(timezone('UTC', m.created_at) AS DATE) AS md,
        CAST(timezone('UTC', fs.first_sub) AS DATE) AS sd
    FROM o JOIN members m USING (customer_id) JOIN __revenue_waterfall__ w USING (order_id)
    LEFT JOIN fs USING (customer_id)
)
SELECT order_id, customer_id, created_at, CAST(date_trunc('month', md) AS DATE) AS cohort_month,
    (od - md)::INTEGER AS customer_age_days,
    ((year(od) * 12 + month(od)) - (year(md) * 12 + month(md)))::INTEGER AS customer_age_months,
    CASE WHEN first_sub <= created_at THEN (od - sd) END::INTEGER AS subscription_age_days,
    CASE WHEN first_sub <= created_at THEN (year(od) * 12 + month(od)) - (year(sd) * 12 + month(sd)) END::INTEGER
        AS subscription_age_months,
    net_revenue, (net_revenue - new_member - loyalty_item - loyalty_order)::DECIMAL(18, 2) AS adjusted_revenue
FROM x
