-- Per shipment: imputed postage (means rounded half up in exact decimals), coolant share,
-- transit days and lateness by local date.
WITH s AS (
    SELECT *, nullif(upper(regexp_replace(carrier, '^\s+|\s+$', '', 'g')), '') AS c,
        CASE WHEN postage_cents IS NOT NULL AND postage_cents <> 1 THEN postage_cents END AS known
    FROM shipments
),
m1 AS (SELECT site_id, c, box_type_id, avg(known) AS a FROM s GROUP BY ALL),
m2 AS (SELECT site_id, c, avg(known) AS a FROM s GROUP BY ALL),
m3 AS (SELECT avg(known) AS a FROM s),
o AS (
    SELECT order_id, coolant_lbs FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1
),
n AS (SELECT order_id, count(*) AS parcels FROM shipments GROUP BY order_id),
x AS (
    SELECT s.*, coalesce(s.destination_tz, 'UTC') AS tz,
        coalesce(s.known / 100.0, round(CAST(coalesce(m1.a, m2.a, m3.a) AS DECIMAL(38, 6)) * 0.01, 2)) AS postage_v
    FROM s LEFT JOIN m1 ON m1.site_id IS NOT DISTINCT FROM s.site_id AND m1.c IS NOT DISTINCT FROM s.c
        AND m1.box_type_id IS NOT DISTINCT FROM s.box_type_id
    LEFT JOIN m2 ON m2.site_id IS NOT DISTINCT FROM s.site_id AND m2.c IS NOT DISTINCT FROM s.c
    CROSS JOIN m3
)
SELECT x.shipment_id, x.order_id, x.c AS carrier, x.postage_v::DECIMAL(18, 2) AS postage, x.known IS NULL AS postage_imputed,
    o.coolant_lbs / n.parcels AS coolant_lbs,
    (CAST(timezone(x.tz, x.delivered_at) AS DATE) - CAST(timezone(x.tz, x.shipped_at) AS DATE))::INTEGER AS transit_days,
    CASE WHEN x.delivered_at IS NOT NULL AND x.estimated_delivery_at IS NOT NULL THEN
        greatest(CAST(timezone(x.tz, x.delivered_at) AS DATE) - CAST(timezone(x.tz, x.estimated_delivery_at) AS DATE), 0)
    END::INTEGER AS days_late
FROM x LEFT JOIN o USING (order_id) LEFT JOIN n USING (order_id)
