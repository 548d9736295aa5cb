-- Status intervals from the order change rows (replays once).
WITH r AS (SELECT DISTINCT ON (order_id, updated_at) * FROM shop_orders ORDER BY order_id, updated_at),
n AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at) AS v,
        lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS nxt
    FROM r
)
SELECT order_id, v::INTEGER AS version_number,
    CASE WHEN coalesce(deleted, false) THEN 'DELETED' WHEN cancelled_at IS NOT NULL THEN 'CANCELLED'
         WHEN completed_at IS NOT NULL THEN 'COMPLETED' WHEN paid_at IS NOT NULL THEN 'PAID' ELSE 'CREATED' END
        AS status,
    CASE WHEN v = 1 THEN created_at ELSE updated_at END AS valid_from, nxt AS valid_to
FROM n
