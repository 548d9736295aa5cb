-- Staged orders shared with a partner, minus other brands' rows.
SELECT order_id, customer_id, site_id, created_at, paid_at, cancelled_at,
    (shipping_fee_cents / 100)::DECIMAL(18, 2) AS shipping_fee
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders)
WHERE rn = 1 AND NOT coalesce(deleted, false) AND NOT coalesce(other_brand, false)
