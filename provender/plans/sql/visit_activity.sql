-- Per-visit counters over unique events.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM web_events WHERE visit_id IS NOT NULL ORDER BY event_id),
x AS (
    SELECT DISTINCT visit_id, k FROM (
        SELECT visit_id, unnest(json_keys(json_extract(TRY_CAST(properties AS JSON), '$.experiments'))) AS k
        FROM e WHERE name = 'experiment_assigned'
            AND json_type(TRY_CAST(properties AS JSON), '$.experiments') = 'OBJECT'
    )
),
xs AS (SELECT visit_id, count(*) AS n FROM x GROUP BY visit_id)
SELECT e.visit_id, min(occurred_at) AS first_event_at, max(occurred_at) AS last_event_at, count(*) AS events,
    count(*) FILTER (WHERE name = '$view') AS page_views, count(*) FILTER (WHERE name = '$click') AS clicks,
    count(*) FILTER (WHERE name = 'viewed_product') AS product_views,
    count(*) FILTER (WHERE name = 'added_to_cart') AS carts,
    count(*) FILTER (WHERE name = 'started_checkout') AS checkouts,
    count(*) FILTER (WHERE name = 'completed_order') AS orders,
    count(*) FILTER (WHERE name = 'signed_up') AS signups,
    max(CASE WHEN name = 'scrolled' AND json_type(TRY_CAST(properties AS JSON), '$.depth') IN ('BIGINT', 'UBIGINT')
             THEN json_extract(TRY_CAST(properties AS JSON), '$.depth')::BIGINT END)::INTEGER AS max_scroll,
    coalesce(max(xs.n), 0)::BIGINT AS experiments_seen
FROM e LEFT JOIN xs USING (visit_id)
GROUP BY e.visit_id
