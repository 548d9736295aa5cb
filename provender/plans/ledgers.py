"""Customer ledgers kept in the credits table: loyalty points, store credit and the
points balance a customer held when paying an order.

Running balances use a RANGE frame on the entry time, so entries at the same instant
share one balance; per-customer windows are bounded by one customer's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.operators.polymorphic import polymorphic_join

# Loyalty points per currency unit of credit.
POINTS_PER_UNIT = 100
# Order types whose store credit is not an award (bought or bulk credit).
NON_AWARD_ORDER_TYPES = ("GIFT_CARD", "BULK")


def loyalty_ledger(staged_credits: DataFrame) -> DataFrame:
    """Loyalty-point redemptions as signed point entries with a running balance per
    customer (ties share a balance) and the customer's lifetime redeemed points."""
    c = staged_credits.filter(F.col("credit_type") == "LOYALTY_POINTS")
    points = (-F.col("discount") * POINTS_PER_UNIT).cast("bigint")
    w_run = Window.partitionBy("customer_id").orderBy("created_at").rangeBetween(Window.unboundedPreceding,
                                                                                Window.currentRow)
    w_all = Window.partitionBy("customer_id")
    return c.select(
        "credit_id", "customer_id", "order_id", "line_id", "created_at", F.col("discount").alias("amount"),
        points.alias("points"),
        F.sum(points).over(w_run).alias("running_points"),
        (-F.sum(points).over(w_all)).alias("lifetime_redeemed_points"),
        F.count(F.lit(1)).over(w_all).alias("lifetime_redemptions"))


def store_credit_awards(staged_credits: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Store-credit entries with a running total per customer; an entry is an award
    unless its order is a gift-card or bulk order."""
    c = staged_credits.filter(F.col("credit_type") == "STORE_CREDIT") \
        .join(staged_orders.select("order_id", "order_type"), "order_id", "left")
    w_run = Window.partitionBy("customer_id").orderBy("created_at").rangeBetween(Window.unboundedPreceding,
                                                                                Window.currentRow)
    return c.select(
        "credit_id", "customer_id", "order_id", "created_at", F.col("discount").alias("amount"), "order_type",
        (~F.coalesce(F.col("order_type").isin(*NON_AWARD_ORDER_TYPES), F.lit(False))).alias("is_award"),
        F.sum("discount").over(w_run).alias("running_amount"))


def points_at_purchase(staged_credits: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Per paid order: the customer's points balance just before payment, with the
    order's own redemption added back, and the points redeemed on the order.

    Ledger entries and payments are stacked in one time line per customer (payments
    sort before entries at the same instant) and a running sum gives each payment the
    total of the strictly earlier entries; no theta join of orders to entries.
    """
    entries = staged_credits.filter(F.col("credit_type") == "LOYALTY_POINTS").select(
        "customer_id", F.col("created_at").alias("t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("order_id"),
        (-F.col("discount") * POINTS_PER_UNIT).cast("bigint").alias("points"))
    paid = staged_orders.filter(F.col("paid_at").isNotNull()).select(
        "customer_id", F.col("paid_at").alias("t"), F.lit(0).alias("_kind"), "order_id",
        F.lit(0).cast("bigint").alias("points"))
    w = Window.partitionBy("customer_id").orderBy("t", "_kind", "order_id").rowsBetween(Window.unboundedPreceding,
                                                                                      Window.currentRow)
    line = entries.unionByName(paid).withColumn("_before", F.sum("points").over(w))
    at_payment = line.filter(F.col("_kind") == 0).select("order_id", "customer_id", F.col("t").alias("paid_at"),
                                                         F.col("_before").alias("balance_before_payment"))
    redeemed = staged_credits.filter((F.col("credit_type") == "LOYALTY_POINTS") & F.col("order_id").isNotNull()) \
        .groupBy("order_id").agg((F.sum("discount") * POINTS_PER_UNIT).cast("bigint").alias("points_redeemed"))
    r = at_payment.join(redeemed, "order_id", "left")
    used = F.coalesce(F.col("points_redeemed"), F.lit(0))
    return r.select("order_id", "customer_id", "paid_at", "balance_before_payment",
                    (F.col("balance_before_payment") + used).alias("balance_with_order_redemption"),
                    used.alias("points_redeemed"))


def gift_card_ledger(valid_orders: DataFrame, staged_lines: DataFrame, staged_credits: DataFrame) -> DataFrame:
    """Gift cards bought (positive) and redeemed (negative) with running and current balance.

    No card number is recorded, so the cards of a customer are one account.  A purchase is a
    valid gift-card order at the price paid for its lines, a redemption a gift-code credit.
    Entries at the same instant share a running balance.  An account whose first entry is a
    redemption was fed by cards from elsewhere (``is_bulk_generated``) and may be below zero.
    """
    bought = valid_orders.filter("order_type = 'GIFT_CARD'").select("order_id", "customer_id", "created_at") \
        .join(staged_lines.groupBy("order_id").agg(F.expr("sum(paid_price * quantity) as amount")), "order_id") \
        .selectExpr("concat('order-', order_id) as entry_id", "customer_id", "order_id", "'PURCHASE' as entry_type",
                    "cast(amount as decimal(18,2)) as amount", "created_at")
    redeemed = staged_credits.filter("credit_type = 'GIFT_CODE'").selectExpr(
        "concat('credit-', credit_id) as entry_id", "customer_id", "order_id", "'REDEMPTION' as entry_type",
        "cast(-discount as decimal(18,2)) as amount", "created_at")
    account = "partition by customer_id"
    first = f"over ({account} order by created_at, entry_type, entry_id)"
    return bought.unionByName(redeemed).selectExpr(
        "*", f"cast(sum(amount) over ({account} order by created_at) as decimal(18,2)) as balance",
        f"cast(sum(amount) over ({account}) as decimal(18,2)) as current_balance",
        f"first_value(if(entry_type = 'PURCHASE', order_id, null)) {first} as purchase_order_id",
        f"min(if(entry_type = 'PURCHASE', created_at, null)) over ({account}) as first_purchased_at",
        f"max(if(entry_type = 'REDEMPTION', created_at, null)) over ({account}) as last_redeemed_at",
    ).selectExpr("*", "current_balance > 0 as has_outstanding_balance", "purchase_order_id is null as is_bulk_generated")


def credit_targets(staged_credits: DataFrame, staged_orders: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Each credit with the line or order it was given on, and whether it came after that was placed.

    A credit with a line belongs to the line, else to its order (``target_type``).
    ``target_price`` is the line's list price times quantity, for an order the sum of its lines.
    ``exceeds_target`` marks credits above it, ``is_late`` those made after the target; both are
    NULL if the target is missing.
    """
    price = F.col("list_price") * F.col("quantity")
    lines = staged_lines.select(F.col("line_id").alias("target_id"), F.col("created_at").alias("target_created_at"),
                                price.cast("decimal(18,2)").alias("target_price"))
    totals = staged_lines.groupBy("order_id").agg(F.sum(price).cast("decimal(18,2)").alias("target_price"))
    orders = staged_orders.select("order_id", F.col("created_at").alias("target_created_at")).join(totals, "order_id", "left") \
        .withColumnRenamed("order_id", "target_id")
    credits = staged_credits.selectExpr(
        "credit_id", "credit_type", "discount", "created_at", "coalesce(line_id, order_id) as target_id",
        "case when line_id is not null then 'LINE' when order_id is not null then 'ORDER' end as target_type")
    return polymorphic_join(credits, "target_type", "target_id", {"LINE": lines, "ORDER": orders}).selectExpr(
        "credit_id", "credit_type", "discount", "created_at", "target_type", "target_id", "target_created_at", "target_price",
        "discount > target_price as exceeds_target", "created_at > target_created_at as is_late")
