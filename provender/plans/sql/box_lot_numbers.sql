-- Lot number from each box's latest label, checked against the recorded lot.
WITH b AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY box_id ORDER BY valid_from DESC) AS rn FROM box_versions
    ) WHERE rn = 1
),
m AS (
    SELECT *, regexp_extract(box_name, '(^|[^A-Za-z])[Ll][Oo][Tt]\s+([0-9]{4})([^0-9]|$)', 2) AS raw_lot FROM b
)
SELECT box_id, box_name, lot_id, CAST(nullif(raw_lot, '') AS BIGINT) AS label_lot,
    lot_id = CAST(nullif(raw_lot, '') AS BIGINT) AS lot_matches
FROM m
