-- Units, revenue and average prices per UTC day, site and SKU over valid orders.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
),
a AS (
    SELECT CAST(timezone('UTC', o.created_at) AS DATE) AS day, o.site_id, d.sku_id, sum(d.sku_quantity) AS units,
        sum(d.allocated_gross) AS gross, sum(d.allocated_net) AS net, count(DISTINCT d.order_id) AS orders
    FROM __sku_rows__ d JOIN o USING (order_id)
    WHERE d.sku_id IS NOT NULL GROUP BY ALL
)
SELECT day, site_id, sku_id, units, gross::DECIMAL(18, 2) AS gross, net::DECIMAL(18, 2) AS net, orders,
    CASE WHEN units <> 0 THEN (sign(gross) * ((2 * abs(CAST(gross * 100 AS BIGINT)) + units) // (2 * units)) / 100)
        END::DECIMAL(18, 2) AS avg_list_price,
    CASE WHEN units <> 0 THEN (sign(net) * ((2 * abs(CAST(net * 100 AS BIGINT)) + units) // (2 * units)) / 100)
        END::DECIMAL(18, 2) AS effective_price
FROM a
