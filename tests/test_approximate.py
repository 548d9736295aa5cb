"""Approximate aggregates stay within their allowed error of the exact answer."""

import duckdb

from provender.jobs import clickstream, orders


def test_distinct_visitors_within_five_percent(spark, medium):
    got = {(r.day, r.device_type): r for r in clickstream.approx_daily_visitors(spark, medium).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    exact = con.execute(f"""
        WITH v AS (SELECT DISTINCT ON (visit_id) * FROM read_parquet('{medium}/web_visits.parquet') ORDER BY visit_id)
        SELECT CAST(timezone('UTC', started_at) AS DATE) AS day,
            nullif(upper(regexp_replace(device_type, '^\\s+|\\s+$', '', 'g')), '') AS device,
            count(*), count(DISTINCT visitor_token), count(DISTINCT customer_id)
        FROM v GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for day, device, visits, visitors, customers in exact:
        r = got[(day, device)]
        assert r.visits == visits
        assert abs(r.visitors - visitors) <= 0.05 * visitors
        assert abs(r.customers - customers) <= 0.05 * customers


def test_order_value_quantiles_within_five_percent(spark, medium):
    got = {(r.site_id, r.quarter_start): r for r in orders.approx_order_value_quantiles(spark, medium).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"""
        WITH o AS (
            SELECT * FROM (
                SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
                FROM read_parquet('{medium}/shop_orders.parquet')
            ) WHERE rn = 1 AND NOT coalesce(deleted, false) AND paid_at IS NOT NULL AND cancelled_at IS NULL
        ),
        l AS (SELECT order_id, sum(paid_price_cents * quantity) / 100.0 AS v
              FROM read_parquet('{medium}/order_lines.parquet') WHERE NOT coalesce(deleted, false) GROUP BY order_id)
        SELECT o.site_id, CAST(date_trunc('quarter', timezone('UTC', o.created_at)) AS DATE) AS q,
            list(coalesce(l.v, 0) ORDER BY coalesce(l.v, 0)) AS vals
        FROM o LEFT JOIN l USING (order_id) GROUP BY ALL""").fetchall()
    assert len(rows) == len(got)
    for site, quarter, vals in rows:
        r = got[(site, quarter)]
        assert r.orders == len(vals)
        for p, approx in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # nearest rank: the smallest value with at least p of the values at or below it
            k = max(1, -(-int(p * 1000) * len(vals) // 1000))
            exact = vals[k - 1]
            assert abs(approx - exact) <= 0.05 * abs(exact) + 1e-9
