-- Per-order revenue waterfall, written plainly over the raw tables (amounts in cents
-- until the end), as an independent statement of the Spark plan's result.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false)
),
l AS (SELECT * FROM order_lines WHERE NOT coalesce(deleted, false)),
c0 AS (
    SELECT *,
        nullif(upper(regexp_replace(credit_type, '^\s+|\s+$', '', 'g')), '') AS ct,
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
line_credits AS (
    SELECT line_id,
        sum(CASE WHEN coalesce(ct NOT IN ('LOYALTY_POINTS', 'STORE_CREDIT'), true) THEN discount_cents END) AS promo_cents,
        sum(CASE WHEN ct = 'LOYALTY_POINTS' THEN discount_cents END) AS loyalty_cents
    FROM c WHERE line_id IS NOT NULL GROUP BY line_id
),
priced AS (
    SELECT l.order_id,
        CASE WHEN l.promotion_id IS NOT NULL AND l.list_price_cents = 0 THEN coalesce(f.recipe_cents, 0)
             ELSE l.list_price_cents END * l.quantity AS gross,
        l.paid_price_cents * l.quantity AS paid,
        l.promotion_id, l.paid_price_cents, coalesce(l.used_member_pricing, true) AS member,
        coalesce(lc.promo_cents, 0) AS promo_credits, coalesce(lc.loyalty_cents, 0) AS loyalty
    FROM l LEFT JOIN fallback f USING (line_id) LEFT JOIN line_credits lc USING (line_id)
),
split AS (
    SELECT order_id, gross, loyalty,
        CASE WHEN promotion_id IS NULL AND member THEN round(gross * 5 / 100.0) ELSE 0 END AS member_d,
        CASE WHEN promotion_id IS NULL
             THEN gross - paid - CASE WHEN member THEN round(gross * 5 / 100.0) ELSE 0 END ELSE 0 END AS merch_d,
        CASE WHEN promotion_id IS NOT NULL AND paid_price_cents = 0 THEN gross - paid ELSE 0 END AS free_d,
        CASE WHEN promotion_id IS NOT NULL AND paid_price_cents <> 0 THEN gross - paid + promo_credits ELSE 0 END
            AS promo_d
    FROM priced
),
line_sums AS (
    SELECT order_id, sum(gross) AS gross_product, -sum(member_d) AS member, -sum(merch_d) AS merchandising,
        -sum(free_d) AS free_product, -sum(promo_d) AS item_promotion, -sum(loyalty) AS loyalty_item
    FROM split GROUP BY order_id
),
order_credits_b AS (
    SELECT order_id, discount_cents,
        CASE ct WHEN 'FREE_SHIPPING' THEN 'FREE_SHIPPING' WHEN 'LOYALTY_POINTS' THEN 'LOYALTY_ORDER'
                WHEN 'NEW_MEMBER' THEN 'NEW_MEMBER' WHEN 'GIFT_CODE' THEN 'GIFT' WHEN 'STORE_CREDIT' THEN NULL
                ELSE 'OTHER' END AS bucket
    FROM c WHERE line_id IS NULL AND order_id IS NOT NULL
),
credit_sums AS (
    SELECT order_id,
        -sum(CASE WHEN bucket = 'FREE_SHIPPING' THEN discount_cents END) AS free_shipping,
        bool_or(bucket = 'FREE_SHIPPING' AND discount_cents = 0) AS free_zero,
        -sum(CASE WHEN bucket = 'LOYALTY_ORDER' THEN discount_cents END) AS loyalty_order,
        -sum(CASE WHEN bucket = 'NEW_MEMBER' THEN discount_cents END) AS new_member,
        -sum(CASE WHEN bucket = 'GIFT' THEN discount_cents END) AS gift,
        -sum(CASE WHEN bucket = 'OTHER' THEN discount_cents END) AS other
    FROM order_credits_b GROUP BY order_id
),
pay AS (
    SELECT charge_id, amount_cents, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS k FROM payment_ledger
),
refunds AS (
    SELECT ch.charge_id,
        CASE WHEN coalesce(r.total, 0) = ch.amount_cents THEN ch.amount_cents ELSE 0 END AS net_refund
    FROM pay ch LEFT JOIN (SELECT charge_id, sum(amount_cents) AS total FROM pay WHERE k = 'refund' GROUP BY charge_id) r
        USING (charge_id)
    WHERE ch.k = 'charge'
),
w AS (
    SELECT o.order_id,
        coalesce(ls.gross_product, 0) AS gross_product, coalesce(ls.member, 0) AS member,
        coalesce(ls.merchandising, 0) AS merchandising, coalesce(ls.free_product, 0) AS free_product,
        coalesce(ls.item_promotion, 0) AS item_promotion, coalesce(ls.loyalty_item, 0) AS loyalty_item,
        coalesce(o.shipping_fee_cents, 0) + coalesce(o.expedited_fee_cents, 0) AS shipping,
        cs.free_zero, coalesce(cs.free_shipping, 0) AS free_shipping_raw,
        coalesce(cs.loyalty_order, 0) AS loyalty_order, coalesce(cs.new_member, 0) AS new_member,
        coalesce(cs.gift, 0) AS gift, coalesce(cs.other, 0) AS other,
        -coalesce(rf.net_refund, 0) AS refund
    FROM o LEFT JOIN line_sums ls USING (order_id) LEFT JOIN credit_sums cs USING (order_id)
    LEFT JOIN refunds rf ON rf.charge_id = o.charge_id
),
w2 AS (
    SELECT *, gross_product + member + merchandising + free_product + item_promotion + loyalty_item AS net_product,
        CASE WHEN coalesce(free_zero, false) THEN -shipping ELSE free_shipping_raw END AS free_shipping
    FROM w
)
SELECT order_id,
    (gross_product / 100)::DECIMAL(18, 2) AS gross_product, (member / 100)::DECIMAL(18, 2) AS member,
    (merchandising / 100)::DECIMAL(18, 2) AS merchandising, (free_product / 100)::DECIMAL(18, 2) AS free_product,
    (item_promotion / 100)::DECIMAL(18, 2) AS item_promotion, (loyalty_item / 100)::DECIMAL(18, 2) AS loyalty_item,
    (net_product / 100)::DECIMAL(18, 2) AS net_product, (shipping / 100)::DECIMAL(18, 2) AS shipping,
    (free_shipping / 100)::DECIMAL(18, 2) AS free_shipping,
    ((net_product + shipping + free_shipping) / 100)::DECIMAL(18, 2) AS gross_revenue,
    (loyalty_order / 100)::DECIMAL(18, 2) AS loyalty_order, (new_member / 100)::DECIMAL(18, 2) AS new_member,
    (gift / 100)::DECIMAL(18, 2) AS gift, (other / 100)::DECIMAL(18, 2) AS other,
    (refund / 100)::DECIMAL(18, 2) AS refund,
    ((net_product + shipping + free_shipping + loyalty_order + new_member + gift + other + refund) / 100)
        ::DECIMAL(18, 2) AS net_revenue
FROM w2
