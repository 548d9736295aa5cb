-- Signed discount ledger: one row per non-zero line discount and per order-level credit.
WITH l AS (SELECT * FROM order_lines WHERE NOT coalesce(deleted, false)),
c0 AS (
    SELECT *, nullif(upper(regexp_replace(credit_type, '^\s+|\s+$', '', 'g')), '') AS ct,
        CASE WHEN promotion_id IS NOT NULL AND promotion_source IS NULL THEN 'PROMOTION'
             ELSE nullif(upper(regexp_replace(promotion_source, '^\s+|\s+$', '', 'g')), '') END AS ps
    FROM order_credits WHERE NOT coalesce(deleted, false)
),
c AS (
    SELECT * FROM c0
    WHERE NOT (coalesce(ps = 'PROMOTIONS::PROMOTION', false) AND promotion_id IS NOT NULL AND discount_cents = 0)
),
skus AS (
    SELECT *,
        CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY sku_id)
             THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' ELSE valid_from END AS vf,
        coalesce(valid_to, TIMESTAMPTZ '2999-01-01 00:00:00+00') AS vt
    FROM sku_versions
),
fallback AS (
    SELECT l.line_id, sum(s.price_cents * oc.quantity) AS recipe_cents
    FROM l
    JOIN offer_components oc ON oc.offer_id = l.offer_id AND oc.valid_from <= l.created_at
         AND (oc.valid_to IS NULL OR l.created_at < oc.valid_to)
    LEFT JOIN skus s ON s.sku_id = oc.sku_id AND s.vf <= l.created_at AND l.created_at < s.vt
    WHERE l.promotion_id IS NOT NULL AND l.list_price_cents = 0
    GROUP BY l.line_id
),
lc AS (
    SELECT line_id,
        sum(CASE WHEN coalesce(ct NOT IN ('LOYALTY_POINTS', 'STORE_CREDIT'), true) THEN discount_cents END) AS promo,
        sum(CASE WHEN ct = 'LOYALTY_POINTS' THEN discount_cents END) AS loyalty
    FROM c WHERE line_id IS NOT NULL GROUP BY line_id
),
p AS (
    SELECT l.line_id, l.order_id, l.promotion_id, l.paid_price_cents, coalesce(l.used_member_pricing, true) AS member,
        coalesce(lc.promo, 0) AS promo, coalesce(lc.loyalty, 0) AS loyalty,
        CASE WHEN l.promotion_id IS NOT NULL AND l.list_price_cents = 0 THEN coalesce(f.recipe_cents, 0)
             ELSE l.list_price_cents END * l.quantity AS gross,
        l.paid_price_cents * l.quantity AS paid
    FROM l LEFT JOIN fallback f USING (line_id) LEFT JOIN lc USING (line_id)
),
s AS (
    SELECT order_id, line_id, loyalty,
        CASE WHEN promotion_id IS NULL AND member THEN round(gross * 5 / 100.0) ELSE 0 END AS member_d,
        CASE WHEN promotion_id IS NULL
             THEN gross - paid - CASE WHEN member THEN round(gross * 5 / 100.0) ELSE 0 END ELSE 0 END AS merch_d,
        CASE WHEN promotion_id IS NOT NULL AND paid_price_cents = 0 THEN gross - paid ELSE 0 END AS free_d,
        CASE WHEN promotion_id IS NOT NULL AND paid_price_cents <> 0 THEN gross - paid + promo ELSE 0 END AS promo_d
    FROM p
),
line_rows AS (
    SELECT order_id, line_id, 'MEMBER' AS bucket, member_d AS v FROM s
    UNION ALL SELECT order_id, line_id, 'MERCHANDISING', merch_d FROM s
    UNION ALL SELECT order_id, line_id, 'FREE_PRODUCT', free_d FROM s
    UNION ALL SELECT order_id, line_id, 'ITEM_PROMOTION', promo_d FROM s
    UNION ALL SELECT order_id, line_id, 'LOYALTY_ITEM', loyalty FROM s
)
SELECT order_id, line_id, CAST(NULL AS BIGINT) AS credit_id, bucket, (-v / 100)::DECIMAL(18, 2) AS amount
FROM line_rows WHERE v <> 0
UNION ALL
SELECT order_id, NULL, credit_id,
    CASE ct WHEN 'FREE_SHIPPING' THEN 'FREE_SHIPPING' WHEN 'LOYALTY_POINTS' THEN 'LOYALTY_ORDER'
            WHEN 'NEW_MEMBER' THEN 'NEW_MEMBER' WHEN 'GIFT_CODE' THEN 'GIFT' WHEN 'STORE_CREDIT' THEN NULL
            ELSE 'OTHER' END,
    (-discount_cents / 100)::DECIMAL(18, 2)
FROM c WHERE line_id IS NULL
