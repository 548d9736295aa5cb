-- Typed, sequenced events (full build).
WITH e AS (SELECT DISTINCT ON (event_id) * FROM web_events ORDER BY event_id),
x AS (SELECT e.*, TRY_CAST(properties AS JSON) AS j FROM e),
t AS (
    SELECT *,
        CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END AS cat,
        CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN json_extract_string(j, '$.action') END AS act
    FROM x
)
SELECT event_id, visit_id, customer_id,
    CASE WHEN name = 'custom_event' THEN cat || '_' || act ELSE replace(name, ' ', '_') END AS event_name,
    occurred_at, received_at, CAST(timezone('UTC', occurred_at) AS DATE) AS event_date,
    CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN json_extract_string(j, '$.url') END AS page_url,
    CASE WHEN json_type(j, '$.offer_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.offer_id')::BIGINT END AS offer_id,
    CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT') THEN (json_extract(j, '$.price')::BIGINT / 100)::DECIMAL(18, 2) END
        AS price,
    CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.quantity')::BIGINT END AS quantity,
    TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) AS order_id,
    CASE WHEN json_type(j, '$.reason') = 'VARCHAR' THEN json_extract_string(j, '$.reason') END AS reason,
    CASE WHEN json_type(j, '$.changed_by') = 'VARCHAR' THEN json_extract_string(j, '$.changed_by') END AS changed_by,
    CASE WHEN json_type(j, '$.member') = 'BOOLEAN' THEN json_extract(j, '$.member')::BOOLEAN END AS is_member,
    CASE WHEN visit_id IS NOT NULL
         THEN row_number() OVER (PARTITION BY visit_id ORDER BY occurred_at, event_id) END AS sequence_number
FROM t
