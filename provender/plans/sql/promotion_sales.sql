-- Daily sales of promoted lines per site, SKU, promotion source and markdown depth.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
),
d AS (
    SELECT d.*, o.site_id, CAST(timezone('UTC', o.created_at) AS DATE) AS day,
        nullif(upper(regexp_replace(d.line_promotion_source, '^\s+|\s+$', '', 'g')), '') AS src,
        CASE WHEN d.line_gross <> 0
             THEN least(greatest(floor(10 * (1 - CAST(d.line_net AS DECIMAL(38, 10)) / d.line_gross)) * 10, 0), 100)
        END::INTEGER AS depth
    FROM __sku_rows__ d JOIN o USING (order_id)
    WHERE d.line_promotion_id IS NOT NULL
)
SELECT day, site_id, sku_id, src AS promotion_source, depth AS depth_bucket, sum(sku_quantity) AS units,
    sum(allocated_gross)::DECIMAL(18, 2) AS gross, sum(allocated_net)::DECIMAL(18, 2) AS net,
    count(DISTINCT order_id) AS orders
FROM d GROUP BY ALL
