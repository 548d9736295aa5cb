-- Full outer match of orders' charge ids and processor charges.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND charge_id IS NOT NULL
),
l AS (
    SELECT charge_id, amount_cents,
        TRY_CAST(json_extract_string(TRY_CAST(payload AS JSON), '$.metadata.order_id') AS BIGINT) AS payload_order
    FROM payment_ledger WHERE lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) = 'charge'
)
SELECT coalesce(o.charge_id, l.charge_id) AS charge_id, coalesce(o.order_id, l.payload_order) AS order_id,
    (l.amount_cents / 100)::DECIMAL(18, 2) AS charge_amount,
    CASE WHEN o.charge_id IS NOT NULL AND l.charge_id IS NOT NULL THEN 'matched'
         WHEN o.charge_id IS NOT NULL THEN 'order_only' ELSE 'ledger_only' END AS status,
    o.charge_id IS NOT NULL AND l.charge_id IS NOT NULL AND coalesce(l.payload_order <> o.order_id, false)
        AS order_id_mismatch
FROM o FULL JOIN l ON o.charge_id = l.charge_id
