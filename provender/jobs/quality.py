"""Audit-then-publish gate for the staged order tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from provender.jobs.orders import OrderFacts
from provender.operators import quality as q
from provender.sources.staging import percent_failures
from provender.session import fresh_path
from provender.sources.writers import publish_if_valid, write_table


def staged_order_failures(orders: DataFrame, lines: DataFrame, credits: DataFrame) -> DataFrame:
    checks = [
        q.check_not_null(orders, "stage_shop_orders", "order_id"),
        q.check_unique(orders, "stage_shop_orders", "order_id"),
        q.check_not_null(lines, "stage_order_lines", "line_id"),
        q.check_unique(lines, "stage_order_lines", "line_id"),
        q.check_not_null(credits, "stage_order_credits", "credit_id"),
        q.check_unique(credits, "stage_order_credits", "credit_id"),
        q.check_range(percent_failures(credits), "stage_order_credits", "discount_percent", "credit_id", 0.0, 1.0),
    ]
    return reduce(DataFrame.unionByName, checks)


def quality_gate_publish(spark: SparkSession, root: str) -> DataFrame:
    """Store the failing rows, then publish the three staged tables only when no
    error-level assertion failed; returns the stored failures."""
    f = OrderFacts(spark, root)
    base = fresh_path(spark, "order_staging")
    tables = {"stage_shop_orders": f.orders, "stage_order_lines": f.lines, "stage_order_credits": f.credits}
    write_table(staged_order_failures(*tables.values()), f"{base}/failures")
    failures = spark.read.parquet(f"{base}/failures")
    publish_if_valid(tables, failures, f"{base}/production")
    return failures
