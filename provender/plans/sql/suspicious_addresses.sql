-- Addresses whose non-buying visits over the last ten days average more than 1,000 a day.
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM web_visits ORDER BY visit_id),
n AS (
    SELECT ip, count(*) AS visits_10d FROM v
    WHERE started_at >= TIMESTAMPTZ '2024-12-22 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND ip IS NOT NULL
      AND visit_id NOT IN (SELECT visit_id FROM shop_orders WHERE NOT coalesce(deleted, false) AND visit_id IS NOT NULL)
    GROUP BY ip
)
SELECT ip, visits_10d, visits_10d / 10.0 AS daily_rate FROM n WHERE visits_10d / 10.0 > 1000
