-- Largest promotion on each customer's first completed order and latest valid order.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false)
),
p AS (
    SELECT order_id, promotion_id, nullif(upper(regexp_replace(promotion_source, '^\s+|\s+$', '', 'g')), '') AS src
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY discount_cents DESC, promotion_id) AS rn
        FROM order_credits
        WHERE NOT coalesce(deleted, false) AND promotion_id IS NOT NULL AND order_id IS NOT NULL
    ) WHERE rn = 1
),
f AS (SELECT customer_id, arg_min(order_id, (created_at, order_id)) AS first_order_id FROM o
      WHERE completed_at IS NOT NULL GROUP BY customer_id),
l AS (SELECT customer_id, arg_max(order_id, (created_at, order_id)) AS latest_order_id FROM o
      WHERE paid_at IS NOT NULL AND cancelled_at IS NULL GROUP BY customer_id),
c AS (SELECT coalesce(f.customer_id, l.customer_id) AS customer_id, first_order_id, latest_order_id
      FROM f FULL JOIN l USING (customer_id))
SELECT c.customer_id, c.first_order_id, p1.promotion_id AS first_promotion_id, p1.src AS first_promotion_source,
    c.latest_order_id, p2.promotion_id AS latest_promotion_id, p2.src AS latest_promotion_source
FROM c LEFT JOIN p p1 ON p1.order_id = c.first_order_id LEFT JOIN p p2 ON p2.order_id = c.latest_order_id
