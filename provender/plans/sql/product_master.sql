-- Live SKUs with dimension attributes and where they are stocked.
WITH st AS (
    SELECT sku_id, count(DISTINCT site_id) AS sites, sum(quantity) AS on_hand FROM box_versions
    WHERE valid_to IS NULL AND NOT coalesce(deleted, false) AND quantity > 0 GROUP BY sku_id
)
SELECT d.sku_id, v.sku_name, d.vendor_id, d.category, d.weight_lbs, d.stock_class,
    coalesce(st.sites, 0)::BIGINT AS sites_stocked, coalesce(st.on_hand, 0)::BIGINT AS on_hand
FROM __sku_dimension__ d JOIN sku_versions v USING (version_key) LEFT JOIN st ON st.sku_id = d.sku_id
WHERE d.is_current
