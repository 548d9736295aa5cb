-- Units, revenue and unit share per order and category; bundles are their own category.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false)
),
d AS (
    SELECT d.*, o.customer_id, o.created_at AS order_created_at,
        CASE WHEN NOT d.single_sku THEN 'BUNDLE'
             ELSE coalesce(nullif(upper(regexp_replace(d.category, '^\s+|\s+$', '', 'g')), ''), 'UNKNOWN') END AS cat
    FROM __sku_rows__ d JOIN o USING (order_id)
),
a AS (
    SELECT order_id, customer_id, order_created_at, cat AS category, sum(sku_quantity) AS units,
        sum(allocated_gross) AS revenue
    FROM d GROUP BY ALL
)
SELECT order_id, customer_id, category, units, revenue::DECIMAL(18, 2) AS revenue,
    CASE WHEN sum(units) OVER (PARTITION BY order_id) <> 0
         THEN units / sum(units) OVER (PARTITION BY order_id) END AS unit_share,
    row_number() OVER (PARTITION BY customer_id, category ORDER BY order_created_at, order_id)::INTEGER
        AS nth_order_with_category
FROM a
