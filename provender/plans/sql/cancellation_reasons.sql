-- Latest exit survey per subscription with a scrubbed reason.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM web_events WHERE name = 'cancellation_survey' ORDER BY event_id),
s AS (
    SELECT event_id, occurred_at, TRY_CAST(properties AS JSON) AS j FROM e
),
x AS (
    SELECT event_id, occurred_at,
        CASE WHEN json_type(j, '$.subscription_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.subscription_id')::BIGINT END
            AS subscription_id,
        CASE WHEN json_type(j, '$.reason') = 'VARCHAR' THEN json_extract_string(j, '$.reason') END AS reason_raw,
        CASE WHEN json_type(j, '$.sentiment') = 'VARCHAR' THEN json_extract_string(j, '$.sentiment') END AS sentiment_raw,
        CASE WHEN json_type(j, '$.feedback') = 'VARCHAR' THEN json_extract_string(j, '$.feedback') END AS feedback
    FROM s
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY occurred_at DESC, event_id DESC) AS rn
        FROM x WHERE subscription_id IS NOT NULL
    ) WHERE rn = 1
),
r AS (
    SELECT *, upper(regexp_replace(regexp_replace(regexp_replace(reason_raw, '[^A-Za-z0-9]', ' ', 'g'), '  ', ' ', 'g'),
                                   '^\s+|\s+$', '', 'g')) AS reason_clean
    FROM latest
)
SELECT r.subscription_id, m.customer_id, r.event_id, r.occurred_at,
    CASE WHEN reason_clean = '' OR reason_clean = 'NA' THEN NULL ELSE reason_clean END AS reason,
    nullif(lower(regexp_replace(sentiment_raw, '^\s+|\s+$', '', 'g')), '') AS sentiment, r.feedback
FROM r LEFT JOIN memberships m USING (subscription_id)
