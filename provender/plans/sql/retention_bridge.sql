-- Weekly retention bridge by the plain definition: a customer is active at instant T
-- when a valid order falls in [T - 90 days, T); every week boundary is checked.
WITH o AS (
    SELECT o.customer_id, o.created_at, w.net_revenue
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
    ) o JOIN __revenue_waterfall__ w USING (order_id)
    WHERE o.rn = 1 AND NOT coalesce(o.deleted, false) AND o.paid_at IS NOT NULL AND o.cancelled_at IS NULL
),
weeks AS (
    SELECT CAST(d AS DATE) AS week_start, timezone('UTC', CAST(d AS TIMESTAMP)) AS w,
        timezone('UTC', CAST(d AS TIMESTAMP) + INTERVAL 7 DAY) AS e
    FROM generate_series(DATE '2021-12-26', DATE '2024-12-29', INTERVAL 7 DAY) t(d)
),
act AS (
    SELECT DISTINCT weeks.week_start, o.customer_id, 's' AS side FROM weeks JOIN o
        ON o.created_at >= weeks.w - INTERVAL 90 DAY AND o.created_at < weeks.w
    UNION ALL
    SELECT DISTINCT weeks.week_start, o.customer_id, 'e' FROM weeks JOIN o
        ON o.created_at >= weeks.e - INTERVAL 90 DAY AND o.created_at < weeks.e
),
flags AS (
    SELECT week_start, customer_id, bool_or(side = 's') AS s, bool_or(side = 'e') AS e FROM act GROUP BY ALL
),
firsts AS (SELECT customer_id, min(created_at) AS first FROM o GROUP BY customer_id),
new_c AS (
    SELECT weeks.week_start, count(*) AS n FROM weeks JOIN firsts ON firsts.first >= weeks.w AND firsts.first < weeks.e
    GROUP BY ALL
),
f AS (
    SELECT week_start, count(*) FILTER (WHERE s) AS active_start, count(*) FILTER (WHERE e) AS active_end,
        count(*) FILTER (WHERE e AND NOT s) AS gained, count(*) FILTER (WHERE s AND NOT e) AS lost
    FROM flags GROUP BY week_start
),
ord AS (
    SELECT weeks.week_start, count(*) AS orders, sum(o.net_revenue) AS revenue
    FROM weeks JOIN o ON o.created_at >= weeks.w AND o.created_at < weeks.e GROUP BY ALL
)
SELECT weeks.week_start, coalesce(f.active_start, 0)::BIGINT AS active_start, coalesce(new_c.n, 0)::BIGINT AS new,
    (coalesce(f.gained, 0) - coalesce(new_c.n, 0))::BIGINT AS reactivated, (-coalesce(f.lost, 0))::BIGINT AS churned,
    coalesce(f.active_end, 0)::BIGINT AS active_end, coalesce(ord.orders, 0)::BIGINT AS orders,
    coalesce(ord.revenue, 0)::DECIMAL(18, 2) AS revenue
FROM weeks LEFT JOIN f USING (week_start) LEFT JOIN new_c USING (week_start) LEFT JOIN ord USING (week_start)
