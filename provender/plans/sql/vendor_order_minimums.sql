-- Minimum order units per vendor from the mean imputed weight of SKUs sold in six months.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
        AND created_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
sold AS (SELECT DISTINCT d.sku_id FROM __sku_rows__ d JOIN o USING (order_id) WHERE d.sku_id IS NOT NULL),
cur AS (SELECT sku_id, vendor_id, weight_lbs FROM __sku_dimension__ WHERE is_current),
a AS (SELECT vendor_id, count(*) AS skus, avg(weight_lbs) AS mean_weight FROM sold JOIN cur USING (sku_id) GROUP BY vendor_id)
SELECT vendor_id, skus, mean_weight,
    CASE WHEN mean_weight > 0 THEN floor(1200 / mean_weight) END::BIGINT AS min_order_units
FROM a
