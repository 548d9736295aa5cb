"""Product and inventory: the SKU dimension, daily stock per box, box labels, the
planning product list and vendor order minimums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.text import clean_code
from provender.functions.units import MONEY, cents_to_money, to_money
from provender.operators.intervals import expand_to_days, in_interval, widen_validity
from provender.operators.keys import attach_single_row, latest_per_key
from provender.sources.staging import not_true

# Days a box keeps when no best-by date is recorded.
DEFAULT_SHELF_DAYS = 365


def _positive(c: str) -> Column:
    return F.when(F.col(c) > 0, F.col(c))


def impute_group_means(df: DataFrame, values: dict[str, Column], levels: list[list[str]]) -> DataFrame:
    """Fill missing values with the mean over the first grouping level that has one,
    falling back through coarser levels to the whole table (NULL keys group together).

    All columns are imputed together: one aggregate per level, joined back on its keys
    (no window over a handful of category values, which would put a whole category in
    one task), and one whole-table mean attached as a single row."""
    raw = {out: f"_imp_val_{i}" for i, out in enumerate(values)}
    d = df.select("*", *[expr.alias(raw[out]) for out, expr in values.items()])
    fills: dict[str, list[Column]] = {out: [] for out in values}
    for i, keys in enumerate(levels):
        renamed = {k: f"_imp_k{i}_{k}" for k in keys}
        means = d.groupBy(*keys).agg(*[F.avg(raw[out]).alias(f"_imp_m{i}_{raw[out]}") for out in values]) \
            .withColumnsRenamed(renamed)
        d = d.join(means, [d[k].eqNullSafe(means[renamed[k]]) for k in keys], "left").drop(*renamed.values())
        for out in values:
            fills[out].append(F.col(f"_imp_m{i}_{raw[out]}"))
    d = attach_single_row(d, d.agg(*[F.avg(raw[out]).alias(f"_imp_all_{raw[out]}") for out in values]))
    d = d.withColumns({out: F.coalesce(F.col(raw[out]), *fills[out], F.col(f"_imp_all_{raw[out]}")) for out in values})
    helpers = [c for c in d.columns if c.startswith("_imp_")]
    return d.drop(*helpers)


def live_sku_versions(sku_versions: DataFrame) -> DataFrame:
    """Drop every version of a SKU whose current version was removed at the source."""
    removed = sku_versions.filter(F.col("valid_to").isNull() & F.coalesce(F.col("replica_deleted"), F.lit(False))) \
        .select("sku_id").distinct()
    return sku_versions.join(removed, "sku_id", "left_anti")


SKU_DIMENSION_COLUMNS = ("version_key", "sku_id", "vendor_id", "category", "sub_category", "weight_lbs", "unit_cost",
                         "price", "stock_class", "is_current", "valid_from_adj", "valid_to_adj")


def sku_dimension(sku_versions: DataFrame) -> DataFrame:
    """Versioned SKU dimension: clean category, imputed weight and cost, stock class,
    validity widened so facts older than the first snapshot still match."""
    s = live_sku_versions(sku_versions).withColumn("category", clean_code("category")) \
        .withColumn("sub_category", clean_code("sub_category"))
    levels = [["category", "sub_category"], ["category"]]
    s = impute_group_means(s, {"weight_lbs": _positive("weight_lbs"),
                               "_cost": F.when(F.col("cost_cents") > 0, cents_to_money("cost_cents"))}, levels)
    s = widen_validity(s, "sku_id")
    return s.select(
        "version_key", "sku_id", "vendor_id", "category", "sub_category", "weight_lbs",
        to_money(F.col("_cost")).alias("unit_cost"), cents_to_money("price_cents").alias("price"),
        F.when(F.col("is_marketplace"), F.lit("MARKETPLACE")).otherwise(F.lit("OWNED")).alias("stock_class"),
        F.col("valid_to").isNull().alias("is_current"), "valid_from_adj", "valid_to_adj",
        "sku_name", "price_cents", "cost_cents")


def daily_inventory(box_versions: DataFrame, sku_versions: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Stock per box and day, from the latest positive version covering the day.

    Each version is expanded to the dates it covers with a generator, so there is no
    calendar x boxes range join; the SKU version of the day is an equi-join on sku_id.
    """
    b = box_versions.filter((F.col("quantity") > 0) & not_true("deleted"))
    first_day = F.greatest(F.to_date("valid_from"), F.lit(start))
    end_day = F.least(F.coalesce(F.to_date("valid_to"), F.lit(as_of)), F.lit(as_of))
    days = expand_to_days(b, first_day, end_day, "day")
    days = days.filter(F.to_date("valid_from") < F.coalesce(F.to_date("valid_to"), F.lit(dt.date.max)))
    days = latest_per_key(days, ["box_id", "day"], ["valid_from"])
    available = F.greatest(F.col("quantity") - F.col("reserved") - F.col("quarantined"), F.lit(0))
    best_by = F.coalesce(F.col("best_by"), F.date_add("pack_date", DEFAULT_SHELF_DAYS))
    d = days.select("box_id", "day", "sku_id", "site_id", F.col("quantity").alias("on_hand"), "reserved",
                    "quarantined", available.alias("available"),
                    F.when(best_by.isNull() | (best_by >= F.col("day")), available).otherwise(0).alias("sellable"),
                    F.datediff("day", "pack_date").cast("int").alias("age_days"),
                    F.to_timestamp(F.col("day")).alias("_at"))
    skus = widen_validity(sku_versions, "sku_id").select(
        F.col("sku_id").alias("_sku"), "price_cents", "cost_cents", "valid_from_adj", "valid_to_adj")
    d = d.join(skus, (d["sku_id"] == skus["_sku"]) & in_interval(d["_at"], skus["valid_from_adj"], skus["valid_to_adj"]),
               "left")
    return d.select("box_id", "day", "sku_id", "site_id", "on_hand", "reserved", "quarantined", "available",
                    "sellable",
                    (F.col("sellable") * cents_to_money("price_cents")).cast(MONEY).alias("value_at_price"),
                    (F.col("sellable") * cents_to_money("cost_cents")).cast(MONEY).alias("value_at_cost"),
                    "age_days")


LOT_IN_LABEL = r"(?i)(?<![A-Za-z])LOT\s+([0-9]{4})(?![0-9])"


def box_lot_numbers(box_versions: DataFrame) -> DataFrame:
    """Four-digit lot number from each box's latest label, checked against the recorded lot."""
    b = latest_per_key(box_versions, ["box_id"], ["valid_from"])
    label = F.when(F.col("box_name").rlike(LOT_IN_LABEL), F.regexp_extract("box_name", LOT_IN_LABEL, 1).cast("bigint"))
    b = b.select("box_id", "box_name", "lot_id", label.alias("label_lot"))
    return b.withColumn("lot_matches", F.col("lot_id") == F.col("label_lot"))


def product_master(dimension: DataFrame, box_versions: DataFrame) -> DataFrame:
    current = dimension.filter(F.col("is_current"))
    stocked = (box_versions.filter(F.col("valid_to").isNull() & not_true("deleted") & (F.col("quantity") > 0))
               .groupBy("sku_id").agg(F.count_distinct("site_id").alias("sites_stocked"),
                                      F.sum("quantity").alias("on_hand")))
    p = current.join(stocked, "sku_id", "left")
    return p.select("sku_id", "sku_name", "vendor_id", "category", "weight_lbs", "stock_class",
                    F.coalesce("sites_stocked", F.lit(0)).cast("bigint").alias("sites_stocked"),
                    F.coalesce("on_hand", F.lit(0)).cast("bigint").alias("on_hand"))


# Pounds a vendor order must reach.
VENDOR_MINIMUM_LBS = 1200


def vendor_order_minimums(details: DataFrame, valid_orders: DataFrame, dimension: DataFrame, as_of: dt.date,
                          months: int = 6) -> DataFrame:
    lo = F.add_months(F.lit(as_of), -months)
    recent = valid_orders.filter((F.to_date("created_at") >= lo) & (F.col("created_at") < F.to_timestamp(F.lit(as_of))))
    sold = details.filter(F.col("sku_id").isNotNull()).select("order_id", "sku_id") \
        .join(recent.select("order_id"), "order_id", "left_semi").select("sku_id").distinct()
    current = dimension.filter(F.col("is_current")).select("sku_id", "vendor_id", "weight_lbs")
    v = sold.join(current, "sku_id", "inner").groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("skus"), F.avg("weight_lbs").alias("mean_weight"))
    return v.select("vendor_id", "skus", "mean_weight",
                    F.when(F.col("mean_weight") > 0, F.floor(F.lit(VENDOR_MINIMUM_LBS) / F.col("mean_weight")))
                    .cast("bigint").alias("min_order_units"))


# --------------------------------------------------------------------------- movements

def inventory_movements(box_versions: DataFrame) -> DataFrame:
    """Movement log from box history: the first version receives its quantity, each
    later version moves the difference (picks negative, adjustments positive).  Stock
    quarantined on receipt (damaged on arrival) adds an offsetting delivery and
    write-off pair, so received stock and written-off stock both show in the log."""
    b = box_versions.filter(not_true("deleted"))
    w = Window.partitionBy("box_id").orderBy("valid_from", "version_key")
    b = b.withColumn("_prev", F.lag("quantity").over(w)).withColumn("_n", F.row_number().over(w))
    delta = F.col("quantity") - F.coalesce(F.col("_prev"), F.lit(0))
    kind = (F.when(F.col("_n") == 1, F.lit("RECEIVED")).when(delta < 0, F.lit("PICKED"))
            .otherwise(F.lit("ADJUSTED")))
    damaged = F.when((F.col("_n") == 1) & (F.col("quarantined") > 0), F.col("quarantined"))
    entries = F.array(
        F.struct(kind.alias("movement"), delta.alias("units")),
        F.when(damaged.isNotNull(), F.struct(F.lit("DAMAGED_DELIVERY").alias("movement"), damaged.alias("units"))),
        F.when(damaged.isNotNull(), F.struct(F.lit("WRITE_OFF").alias("movement"), (-damaged).alias("units"))))
    m = b.select("box_id", "sku_id", "site_id", "lot_id", "version_key", F.col("valid_from").alias("moved_at"),
                 F.inline(F.array_compact(entries)))
    return m.filter(F.col("units") != 0)


def planning_feeds(inventory: DataFrame, box_versions: DataFrame) -> DataFrame:
    """Planning extracts stacked by feed: available stock per day, SKU and site with
    negatives clamped at 0, and inbound units per Sunday week, SKU and site."""
    stock = inventory.groupBy("day", "sku_id", "site_id").agg(F.sum("available").alias("units")) \
        .select(F.lit("stock").alias("feed"), F.col("day").alias("period_start"), "sku_id", "site_id",
                F.greatest(F.col("units"), F.lit(0)).cast("bigint").alias("units"))
    w = Window.partitionBy("box_id").orderBy("valid_from", "version_key")
    first = box_versions.filter(not_true("deleted")).withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1)
    week = F.date_sub(F.to_date("valid_from"), F.dayofweek(F.to_date("valid_from")) - 1)
    inbound = first.groupBy(week.alias("period_start"), "sku_id", "site_id").agg(
        F.sum("quantity").cast("bigint").alias("units")).select(
        F.lit("inbound").alias("feed"), "period_start", "sku_id", "site_id", "units")
    return stock.unionByName(inbound)
