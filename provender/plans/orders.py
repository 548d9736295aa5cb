"""Order facts: flags, ranks, status history, the daily grid, reconciliation with the
payment processor, shipment performance and product sales reporting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.dates import local_date, quarter_start, utc_date
from provender.functions.text import clean_code, clean_lower
from provender.functions.units import MONEY, cents_to_money, to_money
from provender.operators.intervals import any_span_contains
from provender.operators.keys import attach_single_row, latest_per_key
from provender.plans.revenue import first_charge_per_id, sku_category

ORDER_CLASSES = ("ALC", "SUBSCRIPTION", "GIFT", "GIFT_CARD", "BULK")
REACTIVATION_GAPS = (90, 180, 365)


# --------------------------------------------------------------------------- flags

def shipment_outcomes(shipments: DataFrame) -> DataFrame:
    """Per order: shipped, every parcel delivered, any parcel lost, parcel count."""
    return shipments.groupBy("order_id").agg(
        F.bool_or(F.col("shipped_at").isNotNull()).alias("_shipped"),
        F.bool_and(F.col("delivered_at").isNotNull()).alias("_all_delivered"),
        F.bool_or(F.col("lost_at").isNotNull()).alias("_lost"),
        F.count(F.lit(1)).alias("shipment_count"),
    )


def order_flags(staged_orders: DataFrame, memberships: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per order: type, payment, cancellation, completion, shipping outcome, membership
    at payment and reactivation after long gaps between valid orders."""
    o = staged_orders.select("order_id", "customer_id", "order_type", "created_at", "paid_at", "completed_at",
                             "cancelled_at")
    o = o.join(shipment_outcomes(shipments), "order_id", "left")
    o = any_span_contains(o, memberships, [("customer_id", "customer_id")], "paid_at", "created_at",
                          "cancelled_at", "_member_span")
    valid = F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull()
    o = o.withColumn("is_valid", valid)
    w = Window.partitionBy("customer_id", "is_valid").orderBy("created_at", "order_id")
    prev = F.lag("created_at").over(w)
    gap = F.floor((F.unix_micros("created_at") - F.unix_micros(prev)) / F.lit(86_400_000_000)).cast("int")
    o = o.withColumn("days_since_prior_valid", F.when(F.col("is_valid"), gap))
    flags = [(F.col("order_type") == cls).alias(f"is_{cls.lower()}") for cls in ORDER_CLASSES]
    shipped = F.coalesce(F.col("_shipped"), F.lit(False))
    return o.select(
        "order_id", "customer_id", *flags,
        F.col("paid_at").isNotNull().alias("is_paid"),
        F.col("cancelled_at").isNotNull().alias("is_cancelled"),
        F.col("completed_at").isNotNull().alias("is_completed"),
        "is_valid",
        shipped.alias("is_shipped"),
        (shipped & F.coalesce(F.col("_all_delivered"), F.lit(False))).alias("is_delivered"),
        F.coalesce(F.col("_lost"), F.lit(False)).alias("is_lost"),
        (F.col("paid_at").isNotNull() & F.col("_member_span")).alias("member_when_paid"),
        "days_since_prior_valid",
        *[(F.col("days_since_prior_valid") >= g).alias(f"reactivated_{g}") for g in REACTIVATION_GAPS],
    )


# --------------------------------------------------------------------------- ranks

RANK_CLASSES = ("all", "alc", "subscription", "gift", "gift_card", "per_subscription")
RANK_EVENTS = (("created", "created_at"), ("paid", "paid_at"), ("completed", "completed_at"),
               ("cancelled", "cancelled_at"))
# Paid ranks of these classes count cancelled orders; the other classes skip them.
PAID_RANKS_COUNT_CANCELLED = ("all", "per_subscription")


def order_ranks(staged_orders: DataFrame) -> DataFrame:
    """24 ranks (6 classes x 4 events) computed in one projection, no self-joins.

    Each rank is a running ``count_if`` of the qualifying orders over the customer's
    orders ordered by that event's time; the projection is written as SQL text so
    the 24 window expressions are built in one call.
    """
    member = {
        "all": "true",
        "alc": "order_type = 'ALC'",
        "subscription": "order_type = 'SUBSCRIPTION'",
        "gift": "order_type = 'GIFT'",
        "gift_card": "order_type = 'GIFT_CARD'",
        "per_subscription": "subscription_id is not null",
    }
    cols = []
    for cls in RANK_CLASSES:
        part = "customer_id, subscription_id" if cls == "per_subscription" else "customer_id"
        for event, ts in RANK_EVENTS:
            cond = f"coalesce({member[cls]}, false) and {ts} is not null"
            if event == "paid" and cls not in PAID_RANKS_COUNT_CANCELLED:
                cond += " and cancelled_at is null"
            cols.append(f"case when {cond} then cast(count_if({cond}) over (partition by {part} order by {ts}, "
                        f"order_id rows between unbounded preceding and current row) as int) end "
                        f"as {cls}_{event}_rank")
    return staged_orders.selectExpr("order_id", *cols)


# --------------------------------------------------------------------------- status history

def order_status_history(shop_orders: DataFrame) -> DataFrame:
    """Change rows to status intervals, one per distinct change row, closed by the next."""
    rows = shop_orders.dropDuplicates(["order_id", "updated_at"])
    status = (F.when(F.coalesce(F.col("deleted"), F.lit(False)), F.lit("DELETED"))
              .when(F.col("cancelled_at").isNotNull(), F.lit("CANCELLED"))
              .when(F.col("completed_at").isNotNull(), F.lit("COMPLETED"))
              .when(F.col("paid_at").isNotNull(), F.lit("PAID"))
              .otherwise(F.lit("CREATED")))
    w = Window.partitionBy("order_id").orderBy("updated_at")
    version = F.row_number().over(w)
    return rows.select(
        "order_id", version.cast("int").alias("version_number"), status.alias("status"),
        F.when(version == 1, F.col("created_at")).otherwise(F.col("updated_at")).alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    )


# --------------------------------------------------------------------------- daily grid

def first_valid_order_flag(valid: DataFrame) -> DataFrame:
    """Mark each customer's earliest valid order (by created_at, then order_id)."""
    w = Window.partitionBy("customer_id").orderBy("created_at", "order_id")
    return valid.withColumn("is_first_order", F.row_number().over(w) == 1)


def day_site_grid(sites: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every (day, site) cell: a generator per site row, not a cross join."""
    return sites.select("site_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))


def daily_orders_grid(staged_orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    valid = staged_orders.filter(F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull())
    valid = first_valid_order_flag(valid).withColumn("day", utc_date("created_at"))
    counts = valid.groupBy("day", "site_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_first_order")).alias("first_orders"),
        F.sum("shipping_fee").alias("shipping_fees"))
    sites = staged_orders.filter(F.col("site_id").isNotNull()).select("site_id").distinct()
    grid = day_site_grid(sites, start, end)
    g = grid.join(counts, ["day", "site_id"], "left")
    return g.select("day", "site_id",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("first_orders", F.lit(0)).cast("bigint").alias("first_orders"),
                    F.coalesce("shipping_fees", F.lit(0)).cast(MONEY).alias("shipping_fees"))


# --------------------------------------------------------------------------- payments

def payments_reconciliation(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Full outer match of orders' charge ids, cancelled orders included, against processor charges."""
    left = (staged_orders.filter(F.col("charge_id").isNotNull())
            .groupBy(F.col("charge_id").alias("_o_charge")).agg(F.min("order_id").alias("_o_order")))
    right = (first_charge_per_id(staged_payments)
             .select(F.col("charge_id").alias("_l_charge"), F.col("order_id").alias("_l_order"),
                     F.col("amount").alias("charge_amount")))
    j = left.join(right, left["_o_charge"] == right["_l_charge"], "full")
    both = F.col("_o_charge").isNotNull() & F.col("_l_charge").isNotNull()
    status = F.when(both, F.lit("matched")).when(F.col("_o_charge").isNotNull(), F.lit("order_only")) \
        .otherwise(F.lit("ledger_only"))
    mismatch = both & F.coalesce(F.col("_l_order").isNotNull() & (F.col("_l_order") != F.col("_o_order")),
                                 F.lit(False))
    return j.select(F.coalesce("_o_charge", "_l_charge").alias("charge_id"),
                    F.coalesce("_o_order", "_l_order").alias("order_id"),
                    "charge_amount", status.alias("status"), mismatch.alias("order_id_mismatch"))


def partner_extract(staged_orders: DataFrame) -> DataFrame:
    """Orders shared with a partner, minus rows flagged as another brand's (NULL keeps)."""
    return (staged_orders.filter(~F.coalesce(F.col("other_brand"), F.lit(False)))
            .select("order_id", "customer_id", "site_id", "created_at", "paid_at", "cancelled_at", "shipping_fee"))


# --------------------------------------------------------------------------- margin

MARGIN_DISCOUNTS = ("member", "merchandising", "free_product", "item_promotion", "loyalty_item", "free_shipping",
                    "loyalty_order", "new_member")


def margin_drivers(waterfall: DataFrame, staged_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipped web orders without gift or other discounts, discounts made positive."""
    valid_web = staged_orders.filter(F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull()
                                     & F.col("visit_id").isNotNull()).select("order_id")
    shipped = shipments.filter(F.col("shipped_at").isNotNull()).select("order_id")
    w = (waterfall.filter((F.col("gift") == 0) & (F.col("other") == 0))
         .join(valid_web, "order_id", "left_semi").join(shipped, "order_id", "left_semi"))
    return w.select("order_id", "gross_product",
                    *[(-F.col(c)).cast(MONEY).alias(c) for c in MARGIN_DISCOUNTS],
                    "shipping", F.greatest(F.col("net_revenue"), F.lit(0).cast(MONEY)).cast(MONEY).alias("net_revenue"))


# --------------------------------------------------------------------------- shipments

def shipment_performance(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per shipment: imputed postage, coolant share, transit days and lateness by local date."""
    s = shipments.withColumn("carrier", clean_code("carrier"))
    known = F.when(F.col("postage_cents").isNotNull() & (F.col("postage_cents") != 1), cents_to_money("postage_cents"))
    s = s.withColumn("_known", known)
    fine = s.groupBy("site_id", "carrier", "box_type_id").agg(F.avg("_known").alias("_m1"))
    mid = s.groupBy("site_id", "carrier").agg(F.avg("_known").alias("_m2"))
    overall = s.agg(F.avg("_known").alias("_m3"))
    s = attach_single_row(s.join(fine, ["site_id", "carrier", "box_type_id"], "left")
                          .join(mid, ["site_id", "carrier"], "left"), overall)
    postage = F.coalesce(F.col("_known"), to_money(F.coalesce("_m1", "_m2", "_m3")))
    newest = latest_per_key(shop_orders, ["order_id"], ["updated_at"]).select("order_id", "coolant_lbs")
    parcels = shipments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_parcels"))
    s = s.join(newest, "order_id", "left").join(parcels, "order_id", "left")
    tz = F.coalesce(F.col("destination_tz"), F.lit("UTC"))
    delivered = local_date("delivered_at", tz)
    late = F.datediff(delivered, local_date("estimated_delivery_at", tz))
    return s.select(
        "shipment_id", "order_id", "carrier",
        postage.cast(MONEY).alias("postage"),
        F.col("_known").isNull().alias("postage_imputed"),
        (F.col("coolant_lbs") / F.col("_parcels")).alias("coolant_lbs"),
        F.datediff(delivered, local_date("shipped_at", tz)).cast("int").alias("transit_days"),
        F.when(late.isNotNull(), F.greatest(late, F.lit(0))).cast("int").alias("days_late"),
    )


# --------------------------------------------------------------------------- product sales

def valid_order_keys(staged_orders: DataFrame) -> DataFrame:
    return staged_orders.filter(F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull()) \
        .select("order_id", "customer_id", "site_id", F.col("created_at").alias("order_created_at"))


def daily_product_sales(details: DataFrame, staged_orders: DataFrame) -> DataFrame:
    d = (details.filter(F.col("sku_id").isNotNull())
         .select("order_id", "sku_id", "sku_quantity", "allocated_gross", "allocated_net")
         .join(valid_order_keys(staged_orders), "order_id", "inner")
         .withColumn("day", utc_date("order_created_at")))
    agg = d.groupBy("day", "site_id", "sku_id").agg(
        F.sum("sku_quantity").alias("units"), F.sum("allocated_gross").alias("gross"),
        F.sum("allocated_net").alias("net"), F.count_distinct("order_id").alias("orders"))
    return agg.select(
        "day", "site_id", "sku_id", "units", F.col("gross").cast(MONEY).alias("gross"),
        F.col("net").cast(MONEY).alias("net"), "orders",
        F.when(F.col("units") != 0, to_money(F.col("gross") / F.col("units"))).alias("avg_list_price"),
        F.when(F.col("units") != 0, to_money(F.col("net") / F.col("units"))).alias("effective_price"))


def markdown_depth(net: Column, gross: Column) -> Column:
    """Markdown bucket in steps of 10 (0..100) from the line's net over gross, exact decimals."""
    raw = F.floor(F.lit(10) * (F.lit(1) - net / gross)) * 10
    return F.when(gross != 0, F.least(F.greatest(raw, F.lit(0)), F.lit(100))).cast("int")


def promotion_sales(details: DataFrame, staged_lines: DataFrame, staged_orders: DataFrame) -> DataFrame:
    promoted = staged_lines.filter(F.col("promotion_id").isNotNull()).select(
        "line_id", F.col("promotion_source").alias("_line_source"))
    d = (details.select("line_id", "order_id", "sku_id", "sku_quantity", "allocated_gross", "allocated_net",
                        F.col("gross").alias("_line_gross"), F.col("net").alias("_line_net"))
         .join(promoted, "line_id", "inner")
         .join(valid_order_keys(staged_orders), "order_id", "inner")
         .withColumn("day", utc_date("order_created_at"))
         .withColumn("promotion_source", clean_code("_line_source"))
         .withColumn("depth_bucket", markdown_depth(F.col("_line_net"), F.col("_line_gross"))))
    agg = d.groupBy("day", "site_id", "sku_id", "promotion_source", "depth_bucket").agg(
        F.sum("sku_quantity").alias("units"), F.sum("allocated_gross").cast(MONEY).alias("gross"),
        F.sum("allocated_net").cast(MONEY).alias("net"), F.count_distinct("order_id").alias("orders"))
    return agg


def category_affinity(details: DataFrame, staged_orders: DataFrame) -> DataFrame:
    d = (details.select("order_id", "sku_quantity", "allocated_gross", "single_sku", "category")
         .join(valid_order_keys(staged_orders), "order_id", "inner")
         .withColumn("category", sku_category(F.col("single_sku"), F.col("category"))))
    return d.groupBy("customer_id", "category").agg(
        F.sum("allocated_gross").cast(MONEY).alias("revenue"), F.sum("sku_quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"), F.max("order_created_at").alias("last_purchase_at"))


# --------------------------------------------------------------------------- reschedules

RESCHEDULE_ACTORS = ("customer", "support", "system")
IMPACTFUL_DELAY_DAYS = 14


def order_reschedules(events: DataFrame) -> DataFrame:
    """``events`` are unique events with parsed ``props`` (see ``parse_event_properties``)."""
    e = events.filter((F.col("name") == "order_rescheduled"))
    e = e.select("event_id", "occurred_at",
                 F.col("props.order_id").try_cast("bigint").alias("order_id"),
                 F.col("props.reason").alias("_reason"), F.col("props.changed_by").alias("_by"),
                 F.try_to_date(F.col("props.old_scheduled_arrival_date")).alias("_old"),
                 F.try_to_date(F.col("props.new_scheduled_arrival_date")).alias("_new"))
    e = e.filter(F.col("order_id").isNotNull())
    reason = clean_code("_reason")
    actor = clean_lower("_by")
    w = Window.partitionBy("order_id").orderBy("occurred_at", "event_id")
    rank = F.row_number().over(w)
    count = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    days = F.datediff("_new", "_old")
    return e.select(
        "event_id", "order_id", "occurred_at",
        F.when(reason != "NA", reason).alias("reason"),
        F.when(actor.isin(*RESCHEDULE_ACTORS), actor).alias("actor"),
        (F.col("_new") > F.col("_old")).alias("pushed"),
        days.cast("int").alias("days_moved"),
        rank.cast("int").alias("rank"), count.cast("int").alias("reschedule_count"),
        (rank == count).alias("is_latest"),
        ((F.when(actor.isin(*RESCHEDULE_ACTORS), actor) == "customer") & (days >= IMPACTFUL_DELAY_DAYS))
        .alias("impactful"),
    )


# --------------------------------------------------------------------------- quantiles

def approx_order_value_quantiles(staged_orders: DataFrame, staged_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of order value per site and quarter.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches
    map-side, so a busy site never gathers its raw values in one task.
    """
    values = staged_lines.groupBy("order_id").agg(F.sum(F.col("paid_price") * F.col("quantity")).alias("_v"))
    o = (staged_orders.filter(F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull())
         .select("order_id", "site_id", quarter_start("created_at").alias("quarter_start"))
         .join(values, "order_id", "left")
         .withColumn("_v", F.coalesce(F.col("_v").cast("double"), F.lit(0.0))))
    q = F.percentile_approx("_v", [0.5, 0.9, 0.99], accuracy)
    return o.groupBy("site_id", "quarter_start").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "site_id", "quarter_start", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


# --------------------------------------------------------------------------- promotions and channels

def promotion_catalog(staged_lines: DataFrame, staged_credits: DataFrame) -> DataFrame:
    """One catalogue of promotions keyed by (source, id) from the line and credit
    systems: first and last use, usage counts, new-member flag and the offers given
    free under the promotion (its reward items)."""
    lines = staged_lines.filter(F.col("promotion_id").isNotNull()).select(
        F.coalesce("promotion_source", F.lit("PROMOTION")).alias("promotion_source"), "promotion_id", "created_at",
        F.lit(1).alias("_line"), F.lit(0).alias("_credit"), F.lit(False).alias("_new_member"),
        F.when(F.col("paid_price") == 0, F.col("offer_id")).alias("_reward"), F.lit(None).cast(MONEY).alias("_amount"))
    credits = staged_credits.filter(F.col("promotion_id").isNotNull()).select(
        "promotion_source", "promotion_id", "created_at", F.lit(0).alias("_line"), F.lit(1).alias("_credit"),
        (F.col("credit_type") == "NEW_MEMBER").alias("_new_member"), F.lit(None).cast("bigint").alias("_reward"),
        F.col("discount").alias("_amount"))
    u = lines.unionByName(credits)
    return u.groupBy("promotion_source", "promotion_id").agg(
        F.min("created_at").alias("first_used_at"), F.max("created_at").alias("last_used_at"),
        F.sum("_line").alias("lines"), F.sum("_credit").alias("credits"),
        F.coalesce(F.bool_or("_new_member"), F.lit(False)).alias("is_new_member"),
        F.sort_array(F.collect_set("_reward")).alias("reward_offer_ids"),
        F.sum("_amount").cast(MONEY).alias("credit_amount"))


def channel_order_items(staged_orders: DataFrame, staged_lines: DataFrame, shipments: DataFrame,
                        channel: str = "BULK") -> DataFrame:
    """Lines of one wholesale channel's shipped orders with the order's shipped weight."""
    o = staged_orders.filter(F.col("order_type") == channel).select("order_id", "customer_id", "site_id",
                                                                    "created_at")
    weight = shipments.filter(F.col("shipped_at").isNotNull()).groupBy("order_id").agg(
        F.sum("weight_lbs").alias("order_weight_lbs"), F.count(F.lit(1)).alias("parcels"))
    lines = staged_lines.select("line_id", "order_id", "offer_id", "quantity", "paid_price", "product_name")
    return o.join(weight, "order_id", "inner").join(lines, "order_id", "inner").select(
        "order_id", "line_id", "customer_id", "site_id", "created_at", "offer_id", F.trim("product_name")
        .alias("product_name"), "quantity", "paid_price", "parcels", "order_weight_lbs")
