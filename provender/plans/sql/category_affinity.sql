-- Revenue, units, orders and last purchase per customer and category over valid orders.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
)
SELECT o.customer_id,
    CASE WHEN NOT d.single_sku THEN 'BUNDLE'
         ELSE coalesce(nullif(upper(regexp_replace(d.category, '^\s+|\s+$', '', 'g')), ''), 'UNKNOWN') END AS category,
    sum(d.allocated_gross)::DECIMAL(18, 2) AS revenue, sum(d.sku_quantity) AS units,
    count(DISTINCT d.order_id) AS orders, max(o.created_at) AS last_purchase_at
FROM __sku_rows__ d JOIN o USING (order_id)
GROUP BY ALL
