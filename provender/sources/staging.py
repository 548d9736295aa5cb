"""Staging: raw replicated rows to typed, cleaned, current rows.

Each function is a lazy projection over its raw table (plus, for change-data tables,
the newest row per key), so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.dates import utc_date
from provender.functions.text import clean_code, clean_code_sql, clean_lower, strip_ws_sql
from provender.functions.units import cents_to_money, cents_to_money_sql, normalize_percent_sql
from provender.functions.urls import url_host, url_param, url_path
from provender.operators.keys import latest_per_key, once_per_key


def not_true(c: str) -> Column:
    """Soft-delete markers: NULL or false keeps the row."""
    return ~F.coalesce(F.col(c), F.lit(False))


# --------------------------------------------------------------------------- orders

def current_orders(shop_orders: DataFrame) -> DataFrame:
    """Newest change row per order; orders whose newest row is soft-deleted are dropped.

    Rows equal in (order_id, updated_at) are exact replays, so the order is total.
    """
    newest = latest_per_key(shop_orders, ["order_id"], ["updated_at"])
    return newest.filter(not_true("deleted"))


def stage_shop_orders(shop_orders: DataFrame) -> DataFrame:
    """One current, typed, conformed row per live order."""
    o = current_orders(shop_orders)
    return o.selectExpr(
        "order_id", "customer_id", "subscription_id", "parent_order_id", "visit_id", "site_id", "charge_id",
        f"{clean_code_sql('order_type')} as order_type",
        f"{cents_to_money_sql('shipping_fee_cents')} as shipping_fee",
        f"{cents_to_money_sql('expedited_fee_cents')} as expedited_fee",
        "coolant_lbs",
        f"lpad(substring_index({strip_ws_sql('postal_code')}, '-', 1), 5, '0') as postal_code",
        "coalesce(other_brand, false) as other_brand",
        "created_at", "paid_at", "completed_at", "cancelled_at", "updated_at",
    )


def valid_orders(shop_orders: DataFrame) -> DataFrame:
    """Current live orders that are paid and not cancelled."""
    return stage_shop_orders(shop_orders).filter(F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull())


# --------------------------------------------------------------------------- lines and credits

def stage_order_lines(order_lines: DataFrame) -> DataFrame:
    """Live order lines with money columns; member pricing defaults to true."""
    return order_lines.filter(not_true("deleted")).selectExpr(
        "line_id", "order_id", "customer_id", "offer_id", "promotion_id",
        f"{clean_code_sql('promotion_source')} as promotion_source",
        "quantity",
        f"{cents_to_money_sql('list_price_cents')} as list_price",
        f"{cents_to_money_sql('paid_price_cents')} as paid_price",
        "coalesce(used_member_pricing, true) as used_member_pricing",
        "product_name", "created_at", "updated_at",
    )


# Promotion source recorded on zero-value credits that the promotion engine writes by mistake.
BOGUS_ZERO_CREDIT_SOURCE = "PROMOTIONS::PROMOTION"


def stage_order_credits(order_credits: DataFrame) -> DataFrame:
    """Live credits with clean codes and money; bogus zero promotion credits removed.

    Out-of-range percents stay in the output; ``percent_failures`` lists them.
    """
    staged = order_credits.filter(not_true("deleted")).selectExpr(
        "credit_id", "order_id", "line_id", "customer_id", "promotion_id",
        "case when promotion_id is not null and promotion_source is null then 'PROMOTION' "
        f"else {clean_code_sql('promotion_source')} end as promotion_source",
        f"{clean_code_sql('credit_type')} as credit_type",
        f"{cents_to_money_sql('discount_cents')} as discount",
        f"{normalize_percent_sql('discount_percent')} as discount_percent",
        "description", "created_at",
    )
    return staged.filter(
        f"not coalesce(promotion_source = '{BOGUS_ZERO_CREDIT_SOURCE}' and promotion_id is not null "
        "and discount = 0, false)")


def percent_failures(staged_credits: DataFrame) -> DataFrame:
    """Staged credits whose converted percent lies outside [0, 1]; NULL passes."""
    return staged_credits.filter((F.col("discount_percent") < 0) | (F.col("discount_percent") > 1))


# --------------------------------------------------------------------------- payments

PAYLOAD_SCHEMA = (
    "status variant, amount_refunded bigint, refunded boolean, "
    "payment_method_details struct<card: struct<brand: variant>>, metadata struct<order_id: string>"
)


def json_text(field: str) -> Column:
    """Text of a JSON field parsed as ``variant``; numbers, objects and other types give NULL."""
    return F.when(F.schema_of_variant(field) == "STRING", F.col(field).cast("string"))


def stage_payment_entries(payment_ledger: DataFrame) -> DataFrame:
    """Typed charges and refunds; the JSON payload is parsed once per row.

    A payload that is not JSON, a missing path or a value of the wrong type gives
    NULL for that field only.  Refund rows carry no payload fields.
    """
    kind = F.lower(F.regexp_replace("kind", r"^\s+|\s+$", ""))
    p = F.from_json("payload", PAYLOAD_SCHEMA)
    parsed = payment_ledger.select(
        "entry_id", "charge_id", kind.alias("kind"),
        cents_to_money("amount_cents").alias("amount"),
        F.timestamp_seconds("created_epoch").alias("created_at"),
        p.alias("_p"),
    )
    is_charge = F.col("kind") == "charge"

    def charge_only(c: Column) -> Column:
        return F.when(is_charge, c)

    return parsed.select(
        "entry_id", "charge_id", "kind", "amount", "created_at",
        charge_only(json_text("_p.status")).alias("status"),
        charge_only(cents_to_money(F.col("_p.amount_refunded"))).alias("amount_refunded"),
        charge_only(F.col("_p.refunded")).alias("refunded"),
        charge_only(json_text("_p.payment_method_details.card.brand")).alias("card_brand"),
        charge_only(F.col("_p.metadata.order_id").try_cast("bigint")).alias("order_id"),
    )


# --------------------------------------------------------------------------- visits

VISIT_FEED_CUTOVER = dt.datetime(2023, 7, 3, tzinfo=dt.timezone.utc)
SHOP_HOST = "shop.example.com"
JUNK_PATH_PATTERNS = (r"\.js$", r"\.css$", r"\.ico$", r"\.png$", r"wp-login", r"\.php")


def cutover_union(archive: DataFrame, live: DataFrame, ts: str, cutoff: dt.datetime) -> DataFrame:
    """Stitch an archive feed (rows before the cutoff) and a live feed (at or after it)."""
    return (archive.filter(F.col(ts) < F.lit(cutoff))
            .unionByName(live.filter(F.col(ts) >= F.lit(cutoff))))


def _has_utm(url: Column) -> Column:
    return F.coalesce(F.lower(url).rlike(r"[?&]utm_[^=&]*="), F.lit(False))


def stage_visits(web_visits: DataFrame, cutover: dt.datetime = VISIT_FEED_CUTOVER, own_host: str = SHOP_HOST,
                 junk_patterns: tuple[str, ...] = JUNK_PATH_PATTERNS) -> DataFrame:
    """Archive and live feeds stitched at the cutover; landing pages repaired from an
    own-site referrer that carries the campaign tags; URL parts extracted; junk dropped."""
    archive = web_visits.filter(F.col("feed") == "archive")
    live = web_visits.filter(F.col("feed") == "live")
    v = cutover_union(archive, live, "started_at", cutover)
    repaired = F.when((url_host("referrer") == own_host) & _has_utm(F.col("referrer")) & ~_has_utm(F.col("landing_page")),
                      F.col("referrer")).otherwise(F.col("landing_page"))
    v = v.withColumn("landing_url", repaired).withColumn("landing_path", url_path("landing_url"))
    junk = F.lower(F.coalesce(F.col("landing_path"), F.lit(""))).rlike("|".join(junk_patterns))
    v = v.filter(F.col("landing_url").isNotNull() & (F.col("landing_url") != "") & ~junk)

    def tag(name: str) -> Column:
        return clean_lower(F.coalesce(F.col(name), url_param("landing_url", name)))

    return v.select(
        "visit_id", "visitor_token", "customer_id", "ip", "landing_url",
        url_host("landing_url").alias("landing_host"),
        "landing_path",
        url_param("landing_url", "gclid").alias("gclid"),
        "referrer",
        tag("utm_source").alias("utm_source"),
        tag("utm_medium").alias("utm_medium"),
        tag("utm_campaign").alias("utm_campaign"),
        clean_code("device_type").alias("device_type"),
        "started_at",
    )


def unique_visits(web_visits: DataFrame) -> DataFrame:
    """One row per visit: copies from the two feeds differ only in ``feed``."""
    return once_per_key(web_visits.drop("feed"), ["visit_id"])


# --------------------------------------------------------------------------- events

EVENT_PROPERTIES_SCHEMA = (
    "url string, page string, offer_id bigint, price bigint, quantity bigint, order_id string, reason string, "
    "changed_by string, member boolean, category string, action string, label string, in_stock boolean, "
    "depth bigint, source string, "
    "subscription_id bigint, sentiment string, feedback string, "
    "old_scheduled_arrival_date string, new_scheduled_arrival_date string, "
    "experiments map<string, string>, before string, after string"
)


def unique_events(web_events: DataFrame) -> DataFrame:
    """One row per event: replayed rows share their event_id and are identical."""
    return once_per_key(web_events, ["event_id"])


def parse_event_properties(events: DataFrame, out: str = "props") -> DataFrame:
    """Parse the JSON properties once into a struct column; bad JSON or wrong types give NULL fields."""
    return events.withColumn(out, F.from_json("properties", EVENT_PROPERTIES_SCHEMA))


FLAT_PROPERTIES_SCHEMA = (
    "url variant, offer_id bigint, price bigint, quantity bigint, order_id string, reason variant, "
    "changed_by variant, member boolean, category variant, action variant"
)


def flatten_events(events: DataFrame) -> DataFrame:
    """Typed event rows without the sequence number (shared by batch and stream loads).

    A property of another type than its column gives NULL; only ``order_id`` may be text or a number.
    """
    e = events.withColumn("props", F.from_json("properties", FLAT_PROPERTIES_SCHEMA))
    custom = F.concat(json_text("props.category"), F.lit("_"), json_text("props.action"))
    event_name = F.when(F.col("name") == "custom_event", custom).otherwise(F.regexp_replace("name", " ", "_"))
    return e.select(
        "event_id", "visit_id", "customer_id",
        event_name.alias("event_name"),
        "occurred_at", "received_at",
        utc_date("occurred_at").alias("event_date"),
        json_text("props.url").alias("page_url"),
        F.col("props.offer_id").alias("offer_id"),
        cents_to_money(F.col("props.price")).alias("price"),
        F.col("props.quantity").alias("quantity"),
        F.col("props.order_id").try_cast("bigint").alias("order_id"),
        json_text("props.reason").alias("reason"),
        json_text("props.changed_by").alias("changed_by"),
        F.col("props.member").alias("is_member"),
    )
