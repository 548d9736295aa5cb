-- Opened and cancelled subscriptions per day, Sunday week and month, with running totals.
WITH moves AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, 1 AS o, 0 AS c FROM memberships
    UNION ALL
    SELECT CAST(timezone('UTC', cancelled_at) AS DATE), 0, -1 FROM memberships WHERE cancelled_at IS NOT NULL
),
b AS (
    SELECT min(CAST(timezone('UTC', created_at) AS DATE)) AS lo,
        greatest(max(CAST(timezone('UTC', created_at) AS DATE)), max(CAST(timezone('UTC', cancelled_at) AS DATE))) AS hi
    FROM memberships
),
grains AS (
    SELECT 'day' AS grain, d AS p, o, c FROM moves
    UNION ALL SELECT 'week', CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE), o, c FROM moves
    UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), o, c FROM moves
),
spine AS (
    SELECT 'day' AS grain, CAST(x AS DATE) AS p FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(x)
    UNION ALL
    SELECT 'week', CAST(x AS DATE) FROM b, generate_series(CAST(b.lo - CAST(dayofweek(b.lo) AS INTEGER) AS DATE),
        CAST(b.hi - CAST(dayofweek(b.hi) AS INTEGER) AS DATE), INTERVAL 7 DAY) t(x)
    UNION ALL
    SELECT 'month', CAST(x AS DATE) FROM b, generate_series(CAST(date_trunc('month', b.lo) AS DATE),
        CAST(date_trunc('month', b.hi) AS DATE), INTERVAL 1 MONTH) t(x)
),
agg AS (SELECT grain, p, sum(o) AS opened, sum(c) AS cancelled FROM grains GROUP BY grain, p)
SELECT s.grain, s.p AS period_start, coalesce(a.opened, 0)::BIGINT AS opened,
    coalesce(a.cancelled, 0)::BIGINT AS cancelled,
    (coalesce(a.opened, 0) + coalesce(a.cancelled, 0))::BIGINT AS net,
    sum(coalesce(a.opened, 0) + coalesce(a.cancelled, 0)) OVER (PARTITION BY s.grain ORDER BY s.p)::BIGINT
        AS open_at_end
FROM spine s LEFT JOIN agg a ON a.grain = s.grain AND a.p = s.p
