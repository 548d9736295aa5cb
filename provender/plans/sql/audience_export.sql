-- Contactable members with normalised email, phone and postal code and audience flags.
WITH o AS (
    SELECT DISTINCT customer_id FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
),
s AS (SELECT DISTINCT customer_id FROM memberships WHERE cancelled_at IS NULL),
m AS (
    SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e,
        regexp_replace(phone, '[^0-9]', '', 'g') AS d,
        substring(regexp_replace(postal_code, '^\s+|\s+$', '', 'g'), 1, 5) AS p
    FROM members
)
SELECT DISTINCT e AS email,
    CASE WHEN length(d) = 10 THEN d WHEN length(d) = 11 AND starts_with(d, '1') THEN substring(d, 2, 10) END AS phone,
    CASE WHEN regexp_full_match(p, '[0-9]{5}') THEN p END AS postal_code,
    o.customer_id IS NOT NULL AS is_buyer, s.customer_id IS NOT NULL AS is_subscriber
FROM m LEFT JOIN o USING (customer_id) LEFT JOIN s USING (customer_id)
WHERE regexp_full_match(e, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
