-- Shipped web orders without gift or other discounts, discounts positive, revenue floored at 0.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
        AND visit_id IS NOT NULL
)
SELECT w.order_id, w.gross_product, -w.member AS member, -w.merchandising AS merchandising,
    -w.free_product AS free_product, -w.item_promotion AS item_promotion, -w.loyalty_item AS loyalty_item,
    -w.free_shipping AS free_shipping, -w.loyalty_order AS loyalty_order, -w.new_member AS new_member, w.shipping,
    greatest(w.net_revenue, 0)::DECIMAL(18, 2) AS net_revenue
FROM __revenue_waterfall__ w
WHERE w.gift = 0 AND w.other = 0 AND w.order_id IN (SELECT order_id FROM o)
    AND w.order_id IN (SELECT order_id FROM shipments WHERE shipped_at IS NOT NULL)
