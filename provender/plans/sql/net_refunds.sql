-- Net refund per charge: refunds count only when they return the full charge.
WITH pay AS (
    SELECT *, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS k FROM payment_ledger
),
r AS (SELECT charge_id, sum(amount_cents) AS total FROM pay WHERE k = 'refund' GROUP BY charge_id)
SELECT ch.charge_id,
    TRY_CAST(json_extract_string(TRY_CAST(ch.payload AS JSON), '$.metadata.order_id') AS BIGINT) AS order_id,
    (ch.amount_cents / 100)::DECIMAL(18, 2) AS charge_amount,
    (coalesce(r.total, 0) / 100)::DECIMAL(18, 2) AS refunded_sum,
    (CASE WHEN coalesce(r.total, 0) = ch.amount_cents THEN ch.amount_cents ELSE 0 END / 100)::DECIMAL(18, 2)
        AS net_refund
FROM pay ch LEFT JOIN r USING (charge_id)
WHERE ch.k = 'charge'
