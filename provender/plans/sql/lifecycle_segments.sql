-- Lifecycle segments as of 2025-01-01 over members, memberships and valid orders.
WITH o AS (
    SELECT *, nullif(upper(regexp_replace(order_type, '^\s+|\s+$', '', 'g')), '') AS ot
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
        AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
last AS (
    SELECT customer_id, max(created_at) AS last_order, max(created_at) FILTER (WHERE ot = 'SUBSCRIPTION') AS last_sub
    FROM o GROUP BY customer_id
),
latest_open AS (
    SELECT customer_id, upper(regexp_replace(renew_period, '^\s+|\s+$', '', 'g')) AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, subscription_id DESC) AS n
        FROM memberships WHERE cancelled_at IS NULL
    ) WHERE n = 1
),
s AS (
    SELECT customer_id, bool_or(cancelled_at IS NULL) AS has_open, any_value(lo.period) AS period
    FROM memberships LEFT JOIN latest_open lo USING (customer_id) GROUP BY customer_id
),
m AS (
    SELECT mb.customer_id, DATE '2025-01-01' - CAST(timezone('UTC', mb.created_at) AS DATE) AS age,
        DATE '2025-01-01' - CAST(timezone('UTC', last.last_order) AS DATE) AS d,
        DATE '2025-01-01' - CAST(timezone('UTC', last.last_sub) AS DATE) AS sd,
        last.last_order IS NULL AS lead, s.has_open,
        CASE s.period WHEN 'EVERY_2_WEEKS' THEN 45 WHEN 'EVERY_6_WEEKS' THEN 100 ELSE 70 END AS lim
    FROM members mb LEFT JOIN last USING (customer_id) LEFT JOIN s USING (customer_id)
    WHERE mb.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT customer_id,
    coalesce(lead AND age <= 15, false) AS lead_hot,
    coalesce(lead AND age >= 15 AND age <= 45, false) AS lead_warm,
    coalesce(lead AND age > 45, false) AS lead_cold,
    coalesce(NOT lead AND d < 90, false) AS buyer_recent,
    coalesce(NOT lead AND d >= 90 AND d < 180, false) AS buyer_lapsed,
    coalesce(NOT lead AND d >= 180 AND d < 365, false) AS buyer_dormant,
    coalesce(has_open AND coalesce(sd <= lim, false), false) AS subscriber_active,
    coalesce(has_open AND NOT coalesce(sd <= lim, false), false) AS subscriber_lapsed,
    coalesce(NOT has_open, false) AS cancelled_subscriber
FROM m
