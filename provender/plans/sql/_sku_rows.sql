-- Priced lines exploded into SKUs by the recipe in force at order time, with allocation.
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
p AS (
    SELECT l.*, coalesce(cs.cents, 0) AS credit_cents,
        CASE WHEN l.promotion_id IS NOT NULL AND l.list_price_cents = 0 THEN coalesce(f.recipe_cents, 0)
             ELSE l.list_price_cents END * l.quantity AS gross,
        l.paid_price_cents * l.quantity AS paid
    FROM l LEFT JOIN fallback f USING (line_id) LEFT JOIN credit_sum cs USING (line_id)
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
priced AS (
    SELECT line_id, order_id, offer_id, quantity, created_at, promotion_id, promotion_source, gross,
        gross - member_d - (CASE WHEN promotion_id IS NULL THEN gross - paid - member_d ELSE 0 END) - free_d - promo_d
            AS net
    FROM s
),
rows AS (
    SELECT p.*, oc.sku_id, oc.quantity AS cq,
        count(DISTINCT oc.sku_id) OVER (PARTITION BY p.line_id) AS recipe_skus
    FROM priced p LEFT JOIN offer_components oc ON oc.offer_id = p.offer_id AND oc.valid_from <= p.created_at
        AND (oc.valid_to IS NULL OR p.created_at < oc.valid_to)
),
v AS (
    SELECT r.*, s.version_key, s.price_cents, s.cost_cents, s.category, r.quantity * r.cq AS sku_quantity,
        r.recipe_skus <= 1 AS single_sku
    FROM rows r LEFT JOIN skus s ON s.sku_id = r.sku_id AND s.vf <= r.created_at AND r.created_at < s.vt
),
sh AS (
    SELECT *,
        CASE WHEN sku_id IS NULL OR version_key IS NULL OR quantity = 0 OR gross = 0 OR single_sku THEN 1.0
             ELSE least(1.0, CAST(price_cents * sku_quantity AS DOUBLE) / (CAST(gross AS DOUBLE))) END AS share
    FROM v
)
SELECT line_id, order_id, offer_id, sku_id, version_key AS sku_version_key, sku_quantity, single_sku, share,
    round(gross / 100.0 * share, 2)::DECIMAL(18, 2) AS allocated_gross,
    round(net / 100.0 * share, 2)::DECIMAL(18, 2) AS allocated_net,
    CASE WHEN cost_cents > 0 THEN (cost_cents / 100)::DECIMAL(18, 2) END AS unit_cost,
    category, (gross / 100)::DECIMAL(18, 2) AS line_gross, (net / 100)::DECIMAL(18, 2) AS line_net,
    promotion_id AS line_promotion_id, promotion_source AS line_promotion_source
FROM sh
