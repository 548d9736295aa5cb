-- Product views and cart adds with offer, amount, stock and bundle flags.
WITH e AS (
    SELECT DISTINCT ON (event_id) * FROM web_events WHERE name IN ('viewed_product', 'added_to_cart') ORDER BY event_id
),
x AS (
    SELECT e.*, TRY_CAST(properties AS JSON) AS j FROM e
),
y AS (
    SELECT event_id, visit_id, name, occurred_at,
        CASE WHEN json_type(j, '$.offer_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.offer_id')::BIGINT END
            AS offer_id,
        CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.price')::BIGINT END AS price_c,
        coalesce(CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.quantity')::BIGINT END,
                 1) AS quantity,
        CASE WHEN json_type(j, '$.in_stock') = 'BOOLEAN' THEN json_extract(j, '$.in_stock')::BOOLEAN END AS in_stock
    FROM x
),
b AS (
    SELECT y.event_id, count(DISTINCT oc.sku_id) AS skus
    FROM y JOIN offer_components oc ON oc.offer_id = y.offer_id AND oc.valid_from <= y.occurred_at
        AND (oc.valid_to IS NULL OR y.occurred_at < oc.valid_to)
    GROUP BY y.event_id
)
SELECT y.event_id, visit_id, name, occurred_at, offer_id, (price_c / 100)::DECIMAL(18, 2) AS price, quantity,
    (price_c * quantity / 100)::DECIMAL(18, 2) AS amount,
    CASE WHEN name = 'viewed_product' THEN NOT in_stock ELSE false END AS out_of_stock,
    b.skus > 1 AS is_bundle
FROM y LEFT JOIN b USING (event_id)
