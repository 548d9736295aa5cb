-- Per customer: first and current subscription, counts, tenure and recent activity.
WITH m AS (
    SELECT customer_id,
        arg_min(subscription_id, (created_at, subscription_id)) AS first_subscription_id,
        min(created_at) AS first_subscribed_at,
        arg_max(subscription_id, (created_at, subscription_id)) AS current_subscription_id,
        count(*) AS subscription_count, count(cancelled_at) AS cancelled_count,
        bool_or(cancelled_at IS NULL) AS has_open, max(cancelled_at) AS last_cancel
    FROM memberships GROUP BY customer_id
),
o AS (
    SELECT DISTINCT customer_id FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
        AND upper(regexp_replace(order_type, '^\s+|\s+$', '', 'g')) = 'SUBSCRIPTION'
        AND created_at >= TIMESTAMPTZ '2024-10-03 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
t AS (SELECT *, CASE WHEN has_open THEN DATE '2025-01-01' ELSE CAST(timezone('UTC', last_cancel) AS DATE) END AS tenure_end FROM m)
SELECT t.customer_id, first_subscription_id, first_subscribed_at, current_subscription_id, subscription_count,
    cancelled_count, has_open, (tenure_end - CAST(timezone('UTC', first_subscribed_at) AS DATE))::INTEGER AS tenure_days,
    ((year(tenure_end) * 12 + month(tenure_end)) - (year(timezone('UTC', first_subscribed_at)) * 12 + month(timezone('UTC', first_subscribed_at))))
        ::INTEGER AS tenure_months,
    o.customer_id IS NOT NULL AS is_active
FROM t LEFT JOIN o USING (customer_id)
