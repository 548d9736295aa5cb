-- Line pricing and discount split, amounts in cents until the end.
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
      AND line_id IS NOT NULL AND coalesce(ct NOT IN ('LOYALTY_POINTS', 'STORE_CREDIT'), true)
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
credit_sum AS (SELECT line_id, sum(discount_cents) AS cents FROM c GROUP BY line_id),
top_credit AS (
    SELECT line_id, promotion_id FROM (
        SELECT line_id, promotion_id,
            row_number() OVER (PARTITION BY line_id ORDER BY discount_cents DESC, credit_id) AS rn
        FROM c
    ) WHERE rn = 1
),
p AS (
    SELECT l.*, tc.promotion_id AS credit_promotion,
        coalesce(cs.cents, 0) AS credit_cents,
        CASE WHEN l.promotion_id IS NOT NULL AND l.list_price_cents = 0 THEN coalesce(f.recipe_cents, 0)
             ELSE l.list_price_cents END * l.quantity AS gross,
        l.paid_price_cents * l.quantity AS paid
    FROM l LEFT JOIN fallback f USING (line_id) LEFT JOIN credit_sum cs USING (line_id)
    LEFT JOIN top_credit tc USING (line_id)
),
s AS (
    SELECT *,
        CASE WHEN promotion_id IS NULL AND coalesce(used_member_pricing, true) THEN round(gross * 5 / 100.0)
             ELSE 0 END AS member_d,
        CASE WHEN promotion_id IS NOT NULL AND paid_price_cents = 0 THEN gross - paid ELSE 0 END AS free_d,
        CASE WHEN promotion_id IS NOT NULL AND paid_price_cents <> 0 THEN gross - paid + credit_cents ELSE 0 END
            AS promo_d
    FROM p
),
s2 AS (SELECT *, CASE WHEN promotion_id IS NULL THEN gross - paid - member_d ELSE 0 END AS merch_d FROM s)
SELECT line_id, order_id, offer_id, quantity,
    (gross / 100)::DECIMAL(18, 2) AS gross, (member_d / 100)::DECIMAL(18, 2) AS member_discount,
    (merch_d / 100)::DECIMAL(18, 2) AS merchandising_discount, (free_d / 100)::DECIMAL(18, 2) AS free_product_discount,
    (promo_d / 100)::DECIMAL(18, 2) AS promotion_discount,
    ((gross - member_d - merch_d - free_d - promo_d) / 100)::DECIMAL(18, 2) AS net,
    coalesce(credit_promotion, promotion_id) AS promotion_id
FROM s2
