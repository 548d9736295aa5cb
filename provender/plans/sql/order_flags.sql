-- Order flags with a plain range join for membership at payment.
WITH o AS (
    SELECT *, nullif(upper(regexp_replace(order_type, '^\s+|\s+$', '', 'g')), '') AS ot,
        paid_at IS NOT NULL AND cancelled_at IS NULL AS valid
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false)
),
s AS (
    SELECT order_id, bool_or(shipped_at IS NOT NULL) AS shipped, bool_and(delivered_at IS NOT NULL) AS delivered,
        bool_or(lost_at IS NOT NULL) AS lost
    FROM shipments GROUP BY order_id
),
m AS (
    SELECT DISTINCT o.order_id FROM o JOIN memberships ms ON ms.customer_id = o.customer_id
        AND ms.created_at <= o.paid_at AND (ms.cancelled_at IS NULL OR o.paid_at < ms.cancelled_at)
),
g AS (
    SELECT order_id,
        floor((epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at,
              order_id))) / 86400000000.0)::INTEGER AS gap
    FROM o WHERE valid
)
SELECT o.order_id, o.customer_id, o.ot = 'ALC' AS is_alc, o.ot = 'SUBSCRIPTION' AS is_subscription,
    o.ot = 'GIFT' AS is_gift, o.ot = 'GIFT_CARD' AS is_gift_card, o.ot = 'BULK' AS is_bulk,
    o.paid_at IS NOT NULL AS is_paid, o.cancelled_at IS NOT NULL AS is_cancelled,
    o.completed_at IS NOT NULL AS is_completed, o.valid AS is_valid,
    coalesce(s.shipped, false) AS is_shipped, coalesce(s.shipped, false) AND coalesce(s.delivered, false) AS is_delivered,
    coalesce(s.lost, false) AS is_lost,
    o.paid_at IS NOT NULL AND m.order_id IS NOT NULL AS member_when_paid,
    g.gap AS days_since_prior_valid, g.gap >= 90 AS reactivated_90, g.gap >= 180 AS reactivated_180,
    g.gap >= 365 AS reactivated_365
FROM o LEFT JOIN s USING (order_id) LEFT JOIN m USING (order_id) LEFT JOIN g USING (order_id)
