"""Order revenue: line pricing, the discount ledger, net refunds and the revenue waterfall,
plus the SKU-level explosion of lines that product reporting builds on.

Every aggregate is taken to order (or line) grain *before* it is joined, so no join
fans out and every join is an equi-join on a uniformly distributed id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.text import clean_code
from provender.functions.units import MONEY, cents_to_money
from provender.operators.intervals import in_interval, widen_validity
from provender.operators.keys import latest_per_key

# Credit types that never count towards a line's promotion discount.
NON_PROMOTION_LINE_CREDITS = ("LOYALTY_POINTS", "STORE_CREDIT")
# Share of a member line's gross booked as member discount when no promotion applies.
MEMBER_DISCOUNT_RATE = "0.05"

# Order-level credit type -> waterfall bucket; STORE_CREDIT is excluded (NULL bucket),
# any other type goes to OTHER.
CREDIT_BUCKETS = {
    "FREE_SHIPPING": "FREE_SHIPPING",
    "LOYALTY_POINTS": "LOYALTY_ORDER",
    "NEW_MEMBER": "NEW_MEMBER",
    "GIFT_CODE": "GIFT",
    "STORE_CREDIT": None,
}
LINE_BUCKETS = (
    ("member_discount", "MEMBER"),
    ("merchandising_discount", "MERCHANDISING"),
    ("free_product_discount", "FREE_PRODUCT"),
    ("promotion_discount", "ITEM_PROMOTION"),
    ("loyalty_discount", "LOYALTY_ITEM"),
)


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def sku_versions_widened(sku_versions: DataFrame) -> DataFrame:
    """SKU versions with validity widened to 1970 / 2999 (see ``widen_validity``)."""
    return widen_validity(sku_versions, "sku_id")


def recipe_at(lines: DataFrame, offer_components: DataFrame, how: str = "left") -> DataFrame:
    """Each line with the bundle recipe rows in force at its ``created_at``."""
    comp = offer_components.select(
        F.col("offer_id").alias("_c_offer"), F.col("sku_id"), F.col("quantity").alias("component_quantity"),
        F.col("valid_from").alias("_c_from"), F.col("valid_to").alias("_c_to"))
    cond = [lines["offer_id"] == comp["_c_offer"], in_interval(lines["created_at"], comp["_c_from"], comp["_c_to"])]
    return lines.join(comp, cond, how).drop("_c_offer", "_c_from", "_c_to")


def sku_version_at(rows: DataFrame, skus_widened: DataFrame, ts: str, cols: list[str]) -> DataFrame:
    """Attach the SKU version in force at ``rows[ts]`` (left join on sku_id + range)."""
    s = skus_widened.select(F.col("sku_id").alias("_s_sku"), F.col("valid_from_adj").alias("_s_from"),
                            F.col("valid_to_adj").alias("_s_to"), *cols)
    cond = [rows["sku_id"] == s["_s_sku"], in_interval(rows[ts], s["_s_from"], s["_s_to"])]
    return rows.join(s, cond, "left").drop("_s_sku", "_s_from", "_s_to")


def line_credit_summary(staged_credits: DataFrame) -> DataFrame:
    """Per line: promotion credits (types other than loyalty and store credit), the
    promotion of the largest of them (ties to the lower credit_id), and loyalty credits."""
    c = staged_credits.filter(F.col("line_id").isNotNull())
    promo = ~F.coalesce(F.col("credit_type").isin(*NON_PROMOTION_LINE_CREDITS), F.lit(False))
    rank_key = F.struct(F.col("discount"), (-F.col("credit_id")).alias("neg_id"))
    return c.groupBy("line_id").agg(
        F.sum(F.when(promo, F.col("discount"))).alias("promo_credit_sum"),
        F.max_by(F.when(promo, F.struct(F.col("promotion_id").alias("pid"))),
                 F.when(promo, rank_key)).alias("_top"),
        F.sum(F.when(F.col("credit_type") == "LOYALTY_POINTS", F.col("discount"))).alias("loyalty_credit_sum"),
    ).select("line_id", "promo_credit_sum", F.col("_top.pid").alias("top_credit_promotion_id"), "loyalty_credit_sum")


def zero_price_fallback(staged_lines: DataFrame, offer_components: DataFrame, skus_widened: DataFrame) -> DataFrame:
    """Offer price at order time for promoted lines listed at 0: the recipe's SKU
    prices (version then in force) times component quantities.  Only the few lines
    that need it enter the range joins."""
    need = staged_lines.filter(F.col("promotion_id").isNotNull() & (F.col("list_price") == 0)) \
        .select("line_id", "offer_id", "created_at")
    rows = recipe_at(need, offer_components, "inner")
    rows = sku_version_at(rows, skus_widened, "created_at", ["price_cents"])
    return rows.groupBy("line_id").agg(
        cents_to_money(F.sum(F.col("price_cents") * F.col("component_quantity"))).alias("recipe_price"))


def order_line_pricing(staged_lines: DataFrame, staged_credits: DataFrame, offer_components: DataFrame,
                       sku_versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Price each line and split its discount into member, merchandising,
    free-product and promotion parts (all positive); ``loyalty_discount`` carries the
    line's loyalty-point credits for the ledger."""
    skus = sku_versions_widened(sku_versions)
    fallback = zero_price_fallback(staged_lines, offer_components, skus)
    credits = line_credit_summary(staged_credits)
    l = staged_lines.join(fallback, "line_id", "left").join(credits, "line_id", "left")

    gross = ("cast(case when promotion_id is not null and list_price = 0 "
             "then coalesce(recipe_price, 0) else list_price end * quantity as decimal(18,2))")
    l = l.selectExpr(
        "*", f"{gross} as gross",
        f"cast({gross} - paid_price * quantity as decimal(18,2)) as _discount",
        f"cast(case when promotion_id is null and used_member_pricing "
        f"then round({gross} * {MEMBER_DISCOUNT_RATE}bd, 2) else 0 end as decimal(18,2)) as _member")
    return l.selectExpr(
        "line_id", "order_id", "offer_id", "quantity", "gross",
        "_member as member_discount",
        "cast(case when promotion_id is null then _discount - _member else 0 end as decimal(18,2)) "
        "as merchandising_discount",
        "cast(case when promotion_id is not null and paid_price = 0 then _discount else 0 end as decimal(18,2)) "
        "as free_product_discount",
        "cast(case when promotion_id is not null and paid_price != 0 "
        "then _discount + coalesce(promo_credit_sum, 0) else 0 end as decimal(18,2)) as promotion_discount",
        "cast(gross - _member - case when promotion_id is null then _discount - _member else 0 end "
        "- case when promotion_id is not null and paid_price = 0 then _discount else 0 end "
        "- case when promotion_id is not null and paid_price != 0 then _discount + coalesce(promo_credit_sum, 0) "
        "else 0 end as decimal(18,2)) as net",
        "coalesce(top_credit_promotion_id, promotion_id) as promotion_id",
        "cast(coalesce(loyalty_credit_sum, 0) as decimal(18,2)) as loyalty_discount",
        *keep)


def credit_bucket(credit_type: Column) -> Column:
    expr = None
    for ctype, bucket in CREDIT_BUCKETS.items():
        value = F.lit(bucket).cast("string")
        expr = F.when(credit_type == ctype, value) if expr is None else expr.when(credit_type == ctype, value)
    return expr.otherwise(F.lit("OTHER"))


def discount_ledger(priced_lines: DataFrame, staged_credits: DataFrame) -> DataFrame:
    """Every discount of every order in one signed ledger (discounts negative).

    Line discounts are unpivoted with one ``inline`` generator (no self-union);
    order-level credits add one row each, STORE_CREDIT with a NULL bucket.
    """
    entries = F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(c).alias("value")) for c, b in LINE_BUCKETS])
    line_rows = (priced_lines.select("order_id", "line_id", F.inline(entries))
                 .filter(F.col("value") != 0)
                 .select("order_id", "line_id", F.lit(None).cast("bigint").alias("credit_id"), "bucket",
                         (-F.col("value")).cast(MONEY).alias("amount")))
    credit_rows = (staged_credits.filter(F.col("line_id").isNull())
                   .select("order_id", F.lit(None).cast("bigint").alias("line_id"), "credit_id",
                           credit_bucket(F.col("credit_type")).alias("bucket"),
                           (-F.col("discount")).cast(MONEY).alias("amount")))
    return line_rows.unionByName(credit_rows)


def first_charge_per_id(staged_payments: DataFrame) -> DataFrame:
    """One charge row per charge_id (the earliest entry if the processor sent several)."""
    charges = staged_payments.filter(F.col("kind") == "charge")
    return latest_per_key(charges, ["charge_id"], ["created_at", "entry_id"], ascending=True)


def net_refunds(staged_payments: DataFrame) -> DataFrame:
    """Per charge: refunds count only when they return the full charge amount."""
    charges = first_charge_per_id(staged_payments).select(
        "charge_id", "order_id", F.col("amount").alias("charge_amount"))
    refunds = staged_payments.filter(F.col("kind") == "refund").groupBy("charge_id").agg(
        F.sum("amount").alias("_refunded"))
    r = charges.join(refunds, "charge_id", "left")
    refunded = F.coalesce(F.col("_refunded"), _zero()).cast(MONEY)
    return r.select(
        "charge_id", "order_id", "charge_amount", refunded.alias("refunded_sum"),
        F.when(refunded == F.col("charge_amount"), F.col("charge_amount")).otherwise(_zero()).cast(MONEY)
        .alias("net_refund"))


WATERFALL_COLUMNS = ("order_id", "gross_product", "member", "merchandising", "free_product", "item_promotion",
                     "loyalty_item", "net_product", "shipping", "free_shipping", "gross_revenue", "loyalty_order",
                     "new_member", "gift", "other", "refund", "net_revenue")


def revenue_waterfall(staged_orders: DataFrame, priced_lines: DataFrame, staged_credits: DataFrame,
                      refunds: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per order: gross product revenue through discounts, shipping and refunds to net revenue.

    Discounts are negative.  Line and credit sums are aggregated to order grain
    first; the order table drives left joins on order_id (and charge_id for refunds).
    """
    line_sums = priced_lines.groupBy("order_id").agg(
        F.expr("sum(gross) as gross_product"), F.expr("-sum(member_discount) as member"),
        F.expr("-sum(merchandising_discount) as merchandising"), F.expr("-sum(free_product_discount) as free_product"),
        F.expr("-sum(promotion_discount) as item_promotion"), F.expr("-sum(loyalty_discount) as loyalty_item"))
    buckets = " ".join(f"when credit_type = '{t}' then {'NULL' if b is None else repr(b)}"
                       for t, b in CREDIT_BUCKETS.items())
    c = staged_credits.where("line_id is null and order_id is not null") \
        .selectExpr("order_id", "discount", f"case {buckets} else 'OTHER' end as bucket")
    credit_sums = c.groupBy("order_id").agg(
        *[F.expr(f"-sum(case when bucket = '{b}' then discount end) as {b.lower()}")
          for b in ("FREE_SHIPPING", "LOYALTY_ORDER", "NEW_MEMBER", "GIFT", "OTHER")],
        F.expr("max(case when bucket = 'FREE_SHIPPING' then discount = 0 end) as _free_ship_zero"))
    ref = refunds.selectExpr("charge_id as _charge", "net_refund")
    o = staged_orders.select("order_id", "charge_id", "shipping_fee", "expedited_fee", *keep)
    o = o.join(line_sums, "order_id", "left").join(credit_sums, "order_id", "left")
    o = o.join(ref, o["charge_id"] == ref["_charge"], "left")
    z = {c: f"coalesce({c}, 0)" for c in ("gross_product", "member", "merchandising", "free_product",
                                           "item_promotion", "loyalty_item", "free_shipping", "loyalty_order",
                                           "new_member", "gift", "other", "net_refund")}
    shipping = "(coalesce(shipping_fee, 0) + coalesce(expedited_fee, 0))"
    net_product = " + ".join(z[c] for c in ("gross_product", "member", "merchandising", "free_product",
                                            "item_promotion", "loyalty_item"))
    free_ship = f"case when coalesce(_free_ship_zero, false) then -{shipping} else {z['free_shipping']} end"
    o = o.selectExpr(
        "order_id", *keep,
        *[f"cast({z[c]} as decimal(18,2)) as {c}" for c in ("gross_product", "member", "merchandising",
                                                             "free_product", "item_promotion", "loyalty_item")],
        f"cast({net_product} as decimal(18,2)) as net_product",
        f"cast({shipping} as decimal(18,2)) as shipping",
        f"cast({free_ship} as decimal(18,2)) as free_shipping",
        *[f"cast({z[c]} as decimal(18,2)) as {c}" for c in ("loyalty_order", "new_member", "gift", "other")],
        f"cast(-{z['net_refund']} as decimal(18,2)) as refund")
    o = o.selectExpr(
        "*", "cast(net_product + shipping + free_shipping as decimal(18,2)) as gross_revenue",
        "cast(round(net_product + shipping + free_shipping + loyalty_order + new_member + gift + other + refund, 2) "
        "as decimal(18,2)) as net_revenue")
    return o.select(*WATERFALL_COLUMNS, *keep)


# --------------------------------------------------------------------------- SKU level

def order_sku_details(priced_lines: DataFrame, offer_components: DataFrame, sku_versions: DataFrame,
                      sku_cols: tuple[str, ...] = ()) -> DataFrame:
    """Explode priced lines into SKUs by the recipe in force at order time and
    allocate line revenue by SKU price share (capped at 1, not normalised).

    ``priced_lines`` must carry ``created_at``.  Extra SKU version columns listed in
    ``sku_cols`` (for example ``category``) are passed through.
    """
    rows = recipe_at(priced_lines, offer_components, "left")
    w_line = Window.partitionBy("line_id")
    rows = rows.withColumn("_recipe_skus", F.size(F.collect_set("sku_id").over(w_line)))
    rows = sku_version_at(rows, sku_versions_widened(sku_versions), "created_at",
                          [F.col("version_key").alias("sku_version_key"), "price_cents", "cost_cents", *sku_cols])
    rows = rows.selectExpr("*", "quantity * component_quantity as sku_quantity", "_recipe_skus <= 1 as single_sku")
    share = ("case when sku_id is null or sku_version_key is null or quantity = 0 or gross = 0 or single_sku "
             "then 1.0D else least(1.0D, cast(price_cents * sku_quantity as double) / (cast(gross as double) * 100.0D)) "
             "end")
    rows = rows.selectExpr("*", f"{share} as share")
    rows = rows.selectExpr(
        "*", "cast(round(cast(gross as double) * share, 2) as decimal(18,2)) as allocated_gross",
        "cast(round(cast(net as double) * share, 2) as decimal(18,2)) as allocated_net",
        "case when cost_cents > 0 then cast(cast(cost_cents as decimal(20,0)) / 100 as decimal(18,2)) end "
        "as unit_cost")
    return rows.drop("_recipe_skus", "component_quantity")


ORDER_SKU_COLUMNS = ("line_id", "order_id", "offer_id", "sku_id", "sku_version_key", "sku_quantity", "single_sku",
                     "share", "allocated_gross", "allocated_net", "unit_cost")


def sku_category(single_sku: Column, category: Column) -> Column:
    """Product category of a SKU row: bundles are their own category."""
    return F.when(~single_sku, F.lit("BUNDLE")).otherwise(F.coalesce(clean_code(category), F.lit("UNKNOWN")))


def basket_mix(details: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Per order and category: units, allocated revenue, unit share and the customer's
    nth order with that category.  ``details`` carries ``category`` from the SKU version."""
    d = details.select("order_id", "sku_quantity", "allocated_gross", "single_sku", "category") \
        .join(staged_orders.select("order_id", "customer_id", "created_at"), "order_id", "inner")
    d = d.withColumn("category", sku_category(F.col("single_sku"), F.col("category")))
    per_cat = d.groupBy("order_id", "customer_id", "created_at", "category").agg(
        F.sum("sku_quantity").alias("units"), F.sum("allocated_gross").cast(MONEY).alias("revenue"))
    order_units = F.sum("units").over(Window.partitionBy("order_id"))
    nth = F.row_number().over(Window.partitionBy("customer_id", "category").orderBy("created_at", "order_id"))
    return per_cat.select(
        "order_id", "customer_id", "category", "units", "revenue",
        F.when(order_units != 0, F.col("units") / order_units).alias("unit_share"),
        nth.alias("nth_order_with_category"))
