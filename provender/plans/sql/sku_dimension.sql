-- Versioned SKU dimension with imputed weight and cost (exact decimal means for money).
WITH removed AS (SELECT DISTINCT sku_id FROM sku_versions WHERE valid_to IS NULL AND coalesce(replica_deleted, false)),
s AS (
    SELECT *, nullif(upper(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS cat,
        nullif(upper(regexp_replace(sub_category, '^\s+|\s+$', '', 'g')), '') AS sub,
        CASE WHEN weight_lbs > 0 THEN weight_lbs END AS w,
        CASE WHEN cost_cents > 0 THEN CAST(cost_cents AS DECIMAL(38, 6)) * 0.01 END AS c
    FROM sku_versions WHERE sku_id NOT IN (SELECT sku_id FROM removed)
),
g1 AS (SELECT cat, sub, avg(w) AS w1, avg(c) AS c1 FROM s GROUP BY ALL),
g2 AS (SELECT cat, avg(w) AS w2, avg(c) AS c2 FROM s GROUP BY ALL),
g3 AS (SELECT avg(w) AS w3, avg(c) AS c3 FROM s)
SELECT version_key, sku_id, vendor_id, s.cat AS category, s.sub AS sub_category,
    coalesce(s.w, g1.w1, g2.w2, g3.w3) AS weight_lbs,
    round(CAST(coalesce(s.c, g1.c1, g2.c2, g3.c3) AS DECIMAL(38, 6)), 2)::DECIMAL(18, 2) AS unit_cost,
    (price_cents / 100)::DECIMAL(18, 2) AS price,
    CASE WHEN is_marketplace THEN 'MARKETPLACE' ELSE 'OWNED' END AS stock_class,
    valid_to IS NULL AS is_current,
    CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY sku_id) THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
         ELSE valid_from END AS valid_from_adj,
    coalesce(valid_to, TIMESTAMPTZ '2999-01-01 00:00:00+00') AS valid_to_adj
FROM s LEFT JOIN g1 ON g1.cat IS NOT DISTINCT FROM s.cat AND g1.sub IS NOT DISTINCT FROM s.sub
LEFT JOIN g2 ON g2.cat IS NOT DISTINCT FROM s.cat
CROSS JOIN g3
