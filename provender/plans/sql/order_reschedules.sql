-- Delivery reschedules per order with normalised reason and actor.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM web_events WHERE name = 'order_rescheduled' ORDER BY event_id),
x AS (
    SELECT event_id, occurred_at, TRY_CAST(properties AS JSON) AS j FROM e
),
y AS (
    SELECT event_id, occurred_at, TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) AS order_id,
        CASE WHEN json_type(j, '$.reason') = 'VARCHAR' THEN json_extract_string(j, '$.reason') END AS reason_raw,
        CASE WHEN json_type(j, '$.changed_by') = 'VARCHAR' THEN json_extract_string(j, '$.changed_by') END AS by_raw,
        TRY_CAST(json_extract_string(j, '$.old_scheduled_arrival_date') AS DATE) AS old_d,
        TRY_CAST(json_extract_string(j, '$.new_scheduled_arrival_date') AS DATE) AS new_d
    FROM x
),
z AS (
    SELECT *, nullif(upper(regexp_replace(reason_raw, '^\s+|\s+$', '', 'g')), '') AS r,
        nullif(lower(regexp_replace(by_raw, '^\s+|\s+$', '', 'g')), '') AS a,
        row_number() OVER (PARTITION BY order_id ORDER BY occurred_at, event_id) AS rk,
        count(*) OVER (PARTITION BY order_id) AS n
    FROM y WHERE order_id IS NOT NULL
)
SELECT event_id, order_id, occurred_at, CASE WHEN r = 'NA' THEN NULL ELSE r END AS reason,
    CASE WHEN a IN ('customer', 'support', 'system') THEN a END AS actor, new_d > old_d AS pushed,
    (new_d - old_d)::INTEGER AS days_moved, rk::INTEGER AS rank, n::INTEGER AS reschedule_count, rk = n AS is_latest,
    CASE WHEN a IN ('customer', 'support', 'system') THEN a END = 'customer' AND (new_d - old_d) >= 14 AS impactful
FROM z
