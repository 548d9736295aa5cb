-- Ranks of each customer's orders per class and event, one window expression each.
WITH o AS (
    SELECT *, nullif(upper(regexp_replace(order_type, '^\s+|\s+$', '', 'g')), '') AS ot
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false)
)
SELECT order_id,
    CASE WHEN coalesce(true, false) AND created_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(true, false) AND created_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY created_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS all_created_rank,
    CASE WHEN coalesce(true, false) AND paid_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(true, false) AND paid_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY paid_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS all_paid_rank,
    CASE WHEN coalesce(true, false) AND completed_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(true, false) AND completed_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY completed_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS all_completed_rank,
    CASE WHEN coalesce(true, false) AND cancelled_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(true, false) AND cancelled_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY cancelled_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS all_cancelled_rank,
    CASE WHEN coalesce(ot = 'ALC', false) AND created_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'ALC', false) AND created_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY created_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS alc_created_rank,
    CASE WHEN coalesce(ot = 'ALC', false) AND paid_at IS NOT NULL AND cancelled_at IS NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'ALC', false) AND paid_at IS NOT NULL AND cancelled_at IS NULL) OVER (PARTITION BY customer_id ORDER BY paid_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS alc_paid_rank,
    CASE WHEN coalesce(ot = 'ALC', false) AND completed_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'ALC', false) AND completed_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY completed_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS alc_completed_rank,
    CASE WHEN coalesce(ot = 'ALC', false) AND cancelled_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'ALC', false) AND cancelled_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY cancelled_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS alc_cancelled_rank,
    CASE WHEN coalesce(ot = 'SUBSCRIPTION', false) AND created_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'SUBSCRIPTION', false) AND created_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY created_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS subscription_created_rank,
    CASE WHEN coalesce(ot = 'SUBSCRIPTION', false) AND paid_at IS NOT NULL AND cancelled_at IS NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'SUBSCRIPTION', false) AND paid_at IS NOT NULL AND cancelled_at IS NULL) OVER (PARTITION BY customer_id ORDER BY paid_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS subscription_paid_rank,
    CASE WHEN coalesce(ot = 'SUBSCRIPTION', false) AND completed_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'SUBSCRIPTION', false) AND completed_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY completed_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS subscription_completed_rank,
    CASE WHEN coalesce(ot = 'SUBSCRIPTION', false) AND cancelled_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'SUBSCRIPTION', false) AND cancelled_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY cancelled_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS subscription_cancelled_rank,
    CASE WHEN coalesce(ot = 'GIFT', false) AND created_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'GIFT', false) AND created_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY created_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS gift_created_rank,
    CASE WHEN coalesce(ot = 'GIFT', false) AND paid_at IS NOT NULL AND cancelled_at IS NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'GIFT', false) AND paid_at IS NOT NULL AND cancelled_at IS NULL) OVER (PARTITION BY customer_id ORDER BY paid_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS gift_paid_rank,
    CASE WHEN coalesce(ot = 'GIFT', false) AND completed_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'GIFT', false) AND completed_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY completed_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS gift_completed_rank,
    CASE WHEN coalesce(ot = 'GIFT', false) AND cancelled_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'GIFT', false) AND cancelled_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY cancelled_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS gift_cancelled_rank,
    CASE WHEN coalesce(ot = 'GIFT_CARD', false) AND created_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'GIFT_CARD', false) AND created_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY created_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS gift_card_created_rank,
    CASE WHEN coalesce(ot = 'GIFT_CARD', false) AND paid_at IS NOT NULL AND cancelled_at IS NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'GIFT_CARD', false) AND paid_at IS NOT NULL AND cancelled_at IS NULL) OVER (PARTITION BY customer_id ORDER BY paid_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS gift_card_paid_rank,
    CASE WHEN coalesce(ot = 'GIFT_CARD', false) AND completed_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'GIFT_CARD', false) AND completed_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY completed_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS gift_card_completed_rank,
    CASE WHEN coalesce(ot = 'GIFT_CARD', false) AND cancelled_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(ot = 'GIFT_CARD', false) AND cancelled_at IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY cancelled_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS gift_card_cancelled_rank,
    CASE WHEN coalesce(subscription_id IS NOT NULL, false) AND created_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(subscription_id IS NOT NULL, false) AND created_at IS NOT NULL) OVER (PARTITION BY customer_id, subscription_id ORDER BY created_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS per_subscription_created_rank,
    CASE WHEN coalesce(subscription_id IS NOT NULL, false) AND paid_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(subscription_id IS NOT NULL, false) AND paid_at IS NOT NULL) OVER (PARTITION BY customer_id, subscription_id ORDER BY paid_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS per_subscription_paid_rank,
    CASE WHEN coalesce(subscription_id IS NOT NULL, false) AND completed_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(subscription_id IS NOT NULL, false) AND completed_at IS NOT NULL) OVER (PARTITION BY customer_id, subscription_id ORDER BY completed_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS per_subscription_completed_rank,
    CASE WHEN coalesce(subscription_id IS NOT NULL, false) AND cancelled_at IS NOT NULL THEN (count(*) FILTER (WHERE coalesce(subscription_id IS NOT NULL, false) AND cancelled_at IS NOT NULL) OVER (PARTITION BY customer_id, subscription_id ORDER BY cancelled_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS per_subscription_cancelled_rank
FROM o
