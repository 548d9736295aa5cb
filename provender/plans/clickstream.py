"""Clickstream analyses: sessions, per-visit activity and flags, channels, funnels,
cart and experiment events, filter changes, attribution and traffic reports.

Inputs are unique visits (``unique_visits``) and unique events with parsed
properties (``parse_event_properties``) unless a function says otherwise.  The
tracker's crawler visit holds about a tenth of all events and one proxy address a
tenth of all visits, so per-visit work is done with map-side partial aggregation
and per-address work in time buckets, never as one oversized window partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.dates import local_date, utc_date
from provender.functions.text import clean_code, clean_lower, scrub_free_text
from provender.functions.units import cents_to_money
from provender.functions.urls import url_host
from provender.operators.intervals import any_span_contains, in_interval
from provender.operators.windows import bucketed_row_number, sessionize
from provender.session import materialize

SESSION_GAP_MINUTES = 420
INTERNAL_IPS = ("100.64.17.9",)
OWN_HOST = "shop.example.com"
EXPERIMENT_TZ = "America/Los_Angeles"

# Event name -> visit counter.
ACTIVITY_COUNTERS = (
    ("page_views", "$view"),
    ("clicks", "$click"),
    ("product_views", "viewed_product"),
    ("carts", "added_to_cart"),
    ("checkouts", "started_checkout"),
    ("orders", "completed_order"),
    ("signups", "signed_up"),
)
# Checkout funnel steps after landing, each requiring the step before.
FUNNEL_STEPS = (
    ("s2_product", "viewed_product"),
    ("s3_cart", "added_to_cart"),
    ("s4_checkout", "started_checkout"),
    ("s5_payment", "entered_payment"),
    ("s6_order", "completed_order"),
)


# --------------------------------------------------------------------------- sessions

def visit_sessions(visits: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions per network address: a gap of at least ``gap_minutes`` starts a new one."""
    s = sessionize(visits.select("visit_id", "ip", "started_at"), "ip", "started_at", "visit_id",
                   gap_minutes * 60)
    return s.select("visit_id", "ip", "session_number",
                    F.when(F.col("ip").isNotNull(), F.concat_ws("-", "ip", F.col("session_number").cast("string")))
                    .alias("session_id"))


# --------------------------------------------------------------------------- activity and flags

def visit_activity(events: DataFrame) -> DataFrame:
    """Per visit: first and last event and counters; distinct experiment keys are
    de-duplicated per visit before counting (no distinct aggregate over the hot visit)."""
    e = events.filter(F.col("visit_id").isNotNull())
    counters = [F.count_if(F.col("name") == name).alias(col) for col, name in ACTIVITY_COUNTERS]
    a = e.groupBy("visit_id").agg(
        F.min("occurred_at").alias("first_event_at"), F.max("occurred_at").alias("last_event_at"),
        F.count(F.lit(1)).alias("events"), *counters,
        F.max(F.when(F.col("name") == "scrolled", F.col("props.depth"))).cast("int").alias("max_scroll"))
    keys = (e.filter(F.col("name") == "experiment_assigned")
            .select("visit_id", F.explode(F.map_keys("props.experiments")).alias("_k")).distinct()
            .groupBy("visit_id").agg(F.count(F.lit(1)).alias("experiments_seen")))
    a = a.join(keys, "visit_id", "left").withColumn("experiments_seen",
                                                    F.coalesce("experiments_seen", F.lit(0)).cast("bigint"))
    return a.select("visit_id", "first_event_at", "last_event_at", "events",
                    *[c for c, _ in ACTIVITY_COUNTERS], "max_scroll", "experiments_seen")


def is_bot(user_agent: Column) -> Column:
    ua = F.lower(user_agent)
    return F.coalesce(ua.contains("bot") | ua.startswith("python-requests"), F.lit(False))


def visit_flags(visits: DataFrame, activity: DataFrame, valid_orders: DataFrame,
                internal_ips: Sequence[str] = INTERNAL_IPS) -> DataFrame:
    """Per visit: bot, internal, prior-order, prospect, bounce, engaged, duration."""
    first_valid = valid_orders.groupBy("customer_id").agg(F.min("created_at").alias("_first_valid"))
    v = visits.select("visit_id", "customer_id", "ip", "user_agent", "started_at") \
        .join(activity, "visit_id", "left").join(first_valid, "customer_id", "left")

    ips = ", ".join(f"'{ip}'" for ip in internal_ips)
    prior = "coalesce(_first_valid < started_at, false)"
    engaged = ("coalesce(page_views, 0) >= 2 or coalesce(clicks, 0) >= 2 or coalesce(max_scroll >= 25, false) "
               "or coalesce(carts, 0) > 0 or coalesce(checkouts, 0) > 0 or coalesce(orders, 0) > 0")
    return v.selectExpr(
        "visit_id",
        "coalesce(lower(user_agent) like '%bot%' or startswith(lower(user_agent), 'python-requests'), false) "
        "as is_bot",
        f"coalesce(ip in ({ips}), false) as is_internal" if ips else "false as is_internal",
        f"{prior} as prior_order", f"not {prior} as is_prospect",
        "coalesce(events, 0) = 1 as bounce", f"{engaged} as engaged",
        "cast(floor((unix_micros(last_event_at) - unix_micros(first_event_at)) / 1000000) as bigint) "
        "as duration_seconds",
        *[f"cast(coalesce({c}, 0) as bigint) as {c}" for c in ("events", "page_views", "carts", "orders")],
    )


VISIT_FLAG_COLUMNS = ("visit_id", "is_bot", "is_internal", "prior_order", "is_prospect", "bounce", "engaged",
                      "duration_seconds")


def human_visits(visits: DataFrame, internal_ips: Sequence[str] = INTERNAL_IPS) -> DataFrame:
    return visits.filter(~is_bot(F.col("user_agent")) & ~F.coalesce(F.col("ip").isin(*internal_ips), F.lit(False)))


# --------------------------------------------------------------------------- funnel

def funnel_flags(events: DataFrame) -> DataFrame:
    """Per visit: landed (first event a page view) and presence of each later step."""
    e = events.filter(F.col("visit_id").isNotNull())
    first = F.min_by("name", F.struct("occurred_at", "event_id"))
    return e.groupBy("visit_id").agg(
        (first == "$view").alias("_landed"),
        *[F.bool_or(F.col("name") == name).alias(f"_{step}") for step, name in FUNNEL_STEPS])


def cumulative_steps(flags: DataFrame) -> DataFrame:
    """Each step requires the one before, so counts never widen down the funnel."""
    cols = [F.col("_landed").alias("s1_landed")]
    prev = F.col("_landed")
    for step, _ in FUNNEL_STEPS:
        prev = prev & F.col(f"_{step}")
        cols.append(prev.alias(step))
    return flags.select("visit_id", *cols)


def checkout_funnel(visits: DataFrame, events: DataFrame) -> DataFrame:
    steps = cumulative_steps(funnel_flags(events))
    v = human_visits(visits).select("visit_id", utc_date("started_at").alias("visit_date"))
    return v.join(steps, "visit_id", "left").select(
        "visit_id", "visit_date", "s1_landed", *[s for s, _ in FUNNEL_STEPS])


# --------------------------------------------------------------------------- channels

@dataclass(frozen=True)
class ChannelRule:
    """One ordered channel rule: the first rule whose condition is true wins."""

    channel: str
    condition: Column
    paid: bool = False
    social: bool = False


def default_channel_rules(own_host: str = OWN_HOST) -> list[ChannelRule]:
    medium = F.lower(F.col("utm_medium"))
    ref_host = F.lower(url_host("referrer"))
    return [
        ChannelRule("SEM", F.col("gclid").isNotNull() | medium.isin("cpc", "ppc", "paid_search"), paid=True),
        ChannelRule("PAID_SOCIAL", medium == "paid_social", paid=True, social=True),
        ChannelRule("SOCIAL", (medium == "social") | ref_host.contains("social."), social=True),
        ChannelRule("EMAIL", medium == "email"),
        ChannelRule("AFFILIATE", medium == "affiliate", paid=True),
        ChannelRule("SEO", ref_host.contains("search.")),
        ChannelRule("REFERRAL", (F.col("referrer") != "") & (ref_host != own_host.lower())),
    ]


def classify_channels(staged_visits: DataFrame, rules: Sequence[ChannelRule] | None = None,
                      default: str = "DIRECT") -> DataFrame:
    """Ordered rules over campaign tags and referrer; a NULL condition does not match."""
    rules = list(rules) if rules is not None else default_channel_rules()
    index = None
    for i, rule in enumerate(rules):
        cond = F.coalesce(rule.condition, F.lit(False))
        index = F.when(cond, F.lit(i)) if index is None else index.when(cond, F.lit(i))
    v = staged_visits.withColumn("_rule", index)

    def pick(values: list) -> Column:
        expr = F.lit(values[-1])
        for i in reversed(range(len(rules))):
            expr = F.when(F.col("_rule") == i, F.lit(values[i])).otherwise(expr)
        return expr

    return v.select(
        "visit_id",
        pick([r.channel for r in rules] + [default]).alias("channel"),
        pick([r.paid for r in rules] + [False]).alias("is_paid"),
        pick([r.social for r in rules] + [False]).alias("is_social"),
    )


# --------------------------------------------------------------------------- cart and experiments

def cart_events(events: DataFrame, offer_components: DataFrame) -> DataFrame:
    e = events.filter(F.col("name").isin("viewed_product", "added_to_cart")).select(
        "event_id", "visit_id", "name", "occurred_at",
        F.col("props.offer_id").alias("offer_id"),
        cents_to_money(F.col("props.price")).alias("price"),
        F.coalesce(F.col("props.quantity"), F.lit(1)).cast("bigint").alias("quantity"),
        F.col("props.in_stock").alias("_in_stock"))
    comp = offer_components.select(F.col("offer_id").alias("_offer"), "sku_id", F.col("valid_from").alias("_from"),
                                   F.col("valid_to").alias("_to"))
    probe = e.select("event_id", "offer_id", "occurred_at")
    recipe = (probe.join(comp, [probe["offer_id"] == comp["_offer"],
                                in_interval(probe["occurred_at"], comp["_from"], comp["_to"])], "inner")
              .groupBy("event_id").agg(F.count_distinct("sku_id").alias("_skus")))
    e = e.join(recipe, "event_id", "left")
    out_of_stock = F.when(F.col("name") == "viewed_product", ~F.col("_in_stock")).otherwise(F.lit(False))
    return e.select("event_id", "visit_id", "name", "occurred_at", "offer_id", "price", "quantity",
                    (F.col("price") * F.col("quantity")).cast("decimal(18,2)").alias("amount"),
                    out_of_stock.alias("out_of_stock"), (F.col("_skus") > 1).alias("is_bundle"))


def _strip_exp(key: Column) -> Column:
    return F.regexp_replace(key, r"^exp_", "")


def experiment_assignments(events: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    e = events.filter((F.col("name") == "experiment_assigned") & (F.col("occurred_at") >= F.lit(start))
                      & (F.col("occurred_at") < F.lit(end)) & F.col("props.experiments").isNotNull())
    entries = F.transform(F.map_entries("props.experiments"),
                          lambda x: F.struct(_strip_exp(x["key"]).alias("k"), x["value"].alias("v")))
    text = F.array_join(F.transform(F.array_sort(entries),
                                    lambda x: F.concat(x["k"], F.lit(":"), F.coalesce(x["v"], F.lit("")))), ",")
    clean = F.translate(F.upper(text), '{}"', "")
    return e.select("event_id", "visit_id", "customer_id", "occurred_at", clean.alias("assignments"),
                    F.size("props.experiments").cast("int").alias("experiment_count"))


def experiment_exposures(events: DataFrame) -> DataFrame:
    e = events.filter(F.col("name") == "experiment_assigned")
    return e.select("event_id", "visit_id", "occurred_at",
                    F.explode("props.experiments").alias("_k", "variant")) \
        .withColumn("experiment", _strip_exp(F.col("_k"))).drop("_k")


def experiment_population(events: DataFrame, visits: DataFrame, memberships: DataFrame,
                          internal_ips: Sequence[str] = INTERNAL_IPS, tz: str = EXPERIMENT_TZ) -> DataFrame:
    """Exposed sessions (visitor and local date) that saw exactly one variant, without
    bots, staff or visitors who already held a subscription at the visit."""
    v = human_visits(visits, internal_ips).select("visit_id", "visitor_token", "customer_id", "started_at")
    v = any_span_contains(v, memberships, [("customer_id", "customer_id")], "started_at", "created_at",
                          "cancelled_at", "_subscriber").filter(~F.col("_subscriber"))
    x = experiment_exposures(events).join(v, "visit_id", "inner")
    x = x.withColumn("session_date", local_date("occurred_at", tz))
    g = x.groupBy("experiment", "visitor_token", "session_date").agg(
        F.min("variant").alias("variant"), F.max("variant").alias("_max_variant"),
        F.min("occurred_at").alias("first_exposed_at"), F.min("customer_id").alias("customer_id"))
    return g.filter(F.col("variant") == F.col("_max_variant")).drop("_max_variant")


def experiment_conversion(population: DataFrame, visits: DataFrame, valid_with_revenue: DataFrame,
                          tz: str = EXPERIMENT_TZ) -> DataFrame:
    """Per experiment, variant and day: sessions, converting sessions, orders, first
    orders, conversion rate and average order value (no significance test)."""
    w = Window.partitionBy("customer_id").orderBy("created_at", "order_id")
    orders = valid_with_revenue.withColumn("is_first", F.row_number().over(w) == 1) \
        .select("order_id", "visit_id", "is_first", "net_revenue")
    order_sessions = orders.join(visits.select("visit_id", "visitor_token", local_date("started_at", tz)
                                               .alias("session_date")), "visit_id", "inner")
    so = population.select("experiment", "variant", "visitor_token", "session_date") \
        .join(order_sessions, ["visitor_token", "session_date"], "inner")
    keys = ["experiment", "variant", "session_date"]
    per_order = so.dropDuplicates([*keys, "order_id"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_first").alias("first_orders"),
        F.avg(F.col("net_revenue").cast("double")).alias("aov"))
    converting = so.select(*keys, "visitor_token").distinct().groupBy(*keys) \
        .agg(F.count(F.lit(1)).alias("converting_sessions"))
    sessions = population.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"))
    r = sessions.join(converting, keys, "left").join(per_order, keys, "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return r.select(*keys, "sessions", z("converting_sessions").alias("converting_sessions"),
                    z("orders").alias("orders"), z("first_orders").alias("first_orders"),
                    (z("converting_sessions") / F.col("sessions")).alias("conversion_rate"), "aov")


# --------------------------------------------------------------------------- filters

NUMERIC_VARIANT_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


# Braces of a JSON text outside its strings, and the deepest level they reach.
BRACES = r"""regexp_replace(regexp_replace({doc}, '"(\\\\.|[^"\\\\])*"', ''), '[^{{}}]', '')"""
JSON_DEPTH = ("aggregate(split(" + BRACES + ", ''), named_struct('now', 0, 'most', 0), (d, c) -> named_struct("
              "'now', d.now + if(c = '{{', 1, if(c = '}}', -1, 0)), "
              "'most', greatest(d.most, d.now + if(c = '{{', 1, 0))), d -> d.most)")


def json_leaves(doc: str, depth: int) -> Column:
    """Leaves of a JSON object of at most ``depth`` levels, as an array of (key, value
    variant) with nested keys joined by '.'."""
    leaves = F.expr(f"map_entries(from_json({doc}, 'map<string, variant>'))")
    for _ in range(depth - 1):
        leaves = F.flatten(F.transform(leaves, lambda leaf: F.when(
            F.schema_of_variant(leaf["value"]).startswith("OBJECT"),
            F.transform(F.map_entries(F.try_variant_get(leaf["value"], "$", "map<string, variant>")), lambda part: F.struct(
                F.concat_ws(".", leaf["key"], part["key"]).alias("key"), part["value"].alias("value"))))
            .otherwise(F.array(leaf))))
    return F.filter(leaves, lambda leaf: ~F.schema_of_variant(leaf["value"]).startswith("OBJECT"))


def _leaf_parts(prefix: str) -> list[Column]:
    kind = F.expr(f"schema_of_variant({prefix}_value)")
    numeric = kind.rlike(NUMERIC_VARIANT_TYPES)
    text = F.when(kind == "STRING", F.expr(f"try_variant_get({prefix}_value, '$', 'string')")) \
        .otherwise(F.to_json(F.col(f"{prefix}_value")))
    return [F.when(numeric, F.expr(f"try_variant_get({prefix}_value, '$', 'double')") / 100.0)
            .alias(f"{prefix}_number"),
            F.when(~numeric, text).alias(f"{prefix}_text")]


def filter_changes(events: DataFrame) -> DataFrame:
    """One row per filter leaf added or modified between the before and after states."""
    e = events.filter((F.col("name") == "filter_changed") & F.col("props.before").startswith("{")
                      & F.col("props.after").startswith("{")).select("event_id", "props.before", "props.after")
    e = materialize(e, "filter_states")  # read for its depth, then flattened
    depth = e.agg(F.max(F.greatest(*(F.expr(JSON_DEPTH.format(doc=c)) for c in ("before", "after"))))).first()[0] or 1
    j = e.select("event_id", json_leaves("before", depth).alias("old"), F.explode(json_leaves("after", depth)).alias("leaf")) \
        .select("event_id", F.col("leaf.key").alias("path"), F.col("leaf.value").alias("after_value"),
                F.expr("try_element_at(filter(old, x -> x.key = leaf.key), 1).value").alias("before_value"))
    changed = F.to_json("before_value") != F.to_json("after_value")
    j = j.withColumn("change", F.when(F.col("before_value").isNull(), F.lit("added"))
                     .when(changed, F.lit("modified")))
    j = j.filter(F.col("change").isNotNull())
    before_parts, after_parts = _leaf_parts("before"), _leaf_parts("after")
    return j.select("event_id", "path", "change", before_parts[0], after_parts[0], before_parts[1], after_parts[1])


# --------------------------------------------------------------------------- surveys

def cancellation_reasons(events: DataFrame, memberships: DataFrame) -> DataFrame:
    e = events.filter((F.col("name") == "cancellation_survey") & F.col("props.subscription_id").isNotNull())
    e = e.select("event_id", "occurred_at", F.col("props.subscription_id").alias("subscription_id"),
                 F.col("props.reason").alias("_reason"), F.col("props.sentiment").alias("_sentiment"),
                 F.col("props.feedback").alias("feedback"))
    w = Window.partitionBy("subscription_id").orderBy(F.col("occurred_at").desc(), F.col("event_id").desc())
    latest = e.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    owners = memberships.select("subscription_id", "customer_id")
    return latest.join(owners, "subscription_id", "left").select(
        "subscription_id", "customer_id", "event_id", "occurred_at",
        scrub_free_text(F.col("_reason")).alias("reason"), clean_lower("_sentiment").alias("sentiment"),
        "feedback")


# --------------------------------------------------------------------------- attribution

ATTRIBUTION_WINDOW_DAYS = 10


def customer_attribution(members: DataFrame, visits: DataFrame, current_orders: DataFrame,
                         staged_visits: DataFrame, channels: DataFrame,
                         window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Credit each customer with visits to one visit: the first visit when the first
    completed order came within ``window_days`` of sign-up, else that order's visit."""
    first_visit = (visits.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                   .agg(F.min_by("visit_id", F.struct("started_at", "visit_id")).alias("_first_visit")))
    first_order = (current_orders.filter(F.col("completed_at").isNotNull()).groupBy("customer_id")
                   .agg(F.min_by(F.struct(F.col("created_at").alias("at"), F.col("visit_id").alias("visit")),
                                 F.struct("created_at", "order_id")).alias("_fo")))
    m = members.select("customer_id", F.col("created_at").alias("_signed_up")) \
        .join(first_visit, "customer_id", "inner").join(first_order, "customer_id", "left")
    use_first = (F.col("_fo").isNull() | F.col("_fo.visit").isNull()
                 | (F.datediff(utc_date(F.col("_fo.at")), utc_date("_signed_up")) <= window_days))
    m = m.select("customer_id",
                 F.when(use_first, F.col("_first_visit")).otherwise(F.col("_fo.visit")).alias("attributed_visit_id"),
                 F.when(use_first, F.lit("first_visit")).otherwise(F.lit("order_visit")).alias("rule"))
    tags = staged_visits.select(F.col("visit_id").alias("attributed_visit_id"), "utm_campaign") \
        .join(channels.select(F.col("visit_id").alias("attributed_visit_id"), "channel"), "attributed_visit_id")
    return m.join(tags, "attributed_visit_id", "left").select(
        "customer_id", "attributed_visit_id", "rule", "channel", "utm_campaign")


# --------------------------------------------------------------------------- addresses and traffic

def suspicious_addresses(visits: DataFrame, shop_orders: DataFrame, as_of: dt.date, days: int = 10,
                         threshold: float = 1000.0) -> DataFrame:
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    ordered = shop_orders.filter(~F.coalesce(F.col("deleted"), F.lit(False)) & F.col("visit_id").isNotNull()) \
        .select("visit_id").distinct()
    v = visits.filter((F.col("started_at") >= F.lit(start)) & (F.col("started_at") < F.lit(end))
                      & F.col("ip").isNotNull()).join(ordered, "visit_id", "left_anti")
    a = v.groupBy("ip").agg(F.count(F.lit(1)).alias("visits_10d"))
    return a.withColumn("daily_rate", F.col("visits_10d") / float(days)).filter(F.col("daily_rate") > threshold)


def web_traffic_daily(staged_visits: DataFrame, channels: DataFrame, flags: DataFrame) -> DataFrame:
    v = staged_visits.select("visit_id", "visitor_token", utc_date("started_at").alias("day")) \
        .join(channels.select("visit_id", "channel"), "visit_id", "left") \
        .join(flags.select("visit_id", "engaged"), "visit_id", "left")
    a = v.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.coalesce("engaged", F.lit(False))).alias("engaged"),
        F.count_distinct("visitor_token").alias("visitors"))
    return a.select("day", "channel", "visits", "engaged", (F.col("visits") - F.col("engaged")).alias("bounces"),
                    "visitors")


def approx_daily_visitors(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates per day and device: one small sketch per group, merged map-side."""
    v = visits.select(utc_date("started_at").alias("day"), clean_code("device_type").alias("device_type"),
                      "visitor_token", "customer_id")
    return v.groupBy("day", "device_type").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("visitor_token", rsd).cast("double").alias("visitors"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"))


# --------------------------------------------------------------------------- events table

def sequence_events(flat_events: DataFrame, whole: DataFrame | None = None) -> DataFrame:
    """Add the 1-based position of each event within its visit (NULL without a visit),
    numbered per visit and day with per-day offsets so the crawler visit is split.
    If ``flat_events`` are those of some days only, ``whole`` has the events of all days."""
    return bucketed_row_number(flat_events, "visit_id", "occurred_at", "event_id", out="sequence_number", whole=whole)


# --------------------------------------------------------------------------- landing-page funnels

@dataclass(frozen=True)
class PathFunnel:
    """A landing-page funnel: visits that land on one of ``landing_prefixes``, view all
    ``required_pages``, none of ``forbidden_pages``, and come from no forbidden referrer."""

    name: str
    landing_prefixes: tuple[str, ...]
    required_pages: tuple[str, ...] = ()
    forbidden_pages: tuple[str, ...] = ()
    forbidden_referrer_hosts: tuple[str, ...] = ()
    exact: bool = False


DEFAULT_PATH_FUNNELS = (
    PathFunnel("HOME", ("/",), exact=True),
    PathFunnel("SHOP", ("/shop",), forbidden_pages=("/quiz",)),
    PathFunnel("PRODUCT", ("/p/",)),
    PathFunnel("QUIZ", ("/quiz",), required_pages=("/quiz/step-1",)),
    PathFunnel("GIFT", ("/gift",), forbidden_referrer_hosts=("search.",)),
)
PATH_STEPS = (("product_views", "viewed_product"), ("carts", "added_to_cart"), ("checkouts", "started_checkout"),
              ("orders", "completed_order"))


def path_funnels(staged_visits: DataFrame, events: DataFrame,
                 funnels: Sequence[PathFunnel] = DEFAULT_PATH_FUNNELS) -> DataFrame:
    """All funnels from one aggregate over events and one pass over visits: each visit
    emits a row per funnel it qualifies for (``inline``), stacked by funnel and day."""
    pages = sorted({p for f in funnels for p in (*f.required_pages, *f.forbidden_pages)})
    page_cols = {p: f"_page_{i}" for i, p in enumerate(pages)}
    e = events.filter(F.col("visit_id").isNotNull())
    flags = e.groupBy("visit_id").agg(
        *[F.bool_or(F.col("name") == n).alias(f"_{c}") for c, n in PATH_STEPS],
        *[F.bool_or((F.col("name") == "$view") & (F.col("props.page") == p)).alias(c) for p, c in page_cols.items()])
    v = staged_visits.select("visit_id", "landing_path", utc_date("started_at").alias("visit_date"),
                             F.lower(url_host("referrer")).alias("_ref_host")).join(flags, "visit_id", "left")
    rows = []
    for f in funnels:
        path = F.coalesce(F.col("landing_path"), F.lit(""))
        landed = None
        for prefix in f.landing_prefixes:
            hit = (path == prefix) if f.exact else path.startswith(prefix)
            landed = hit if landed is None else landed | hit
        cond = landed
        for p in f.required_pages:
            cond = cond & F.coalesce(F.col(page_cols[p]), F.lit(False))
        for p in f.forbidden_pages:
            cond = cond & ~F.coalesce(F.col(page_cols[p]), F.lit(False))
        for h in f.forbidden_referrer_hosts:
            cond = cond & ~F.coalesce(F.col("_ref_host").contains(h), F.lit(False))
        rows.append(F.when(cond, F.struct(F.lit(f.name).alias("funnel"),
                                          *[F.coalesce(F.col(f"_{c}"), F.lit(False)).alias(c) for c, _ in PATH_STEPS])))
    stacked = v.select("visit_date", F.inline(F.array_compact(F.array(*rows))))
    return stacked.groupBy("funnel", "visit_date").agg(
        F.count(F.lit(1)).alias("visits"), *[F.count_if(c).alias(c) for c, _ in PATH_STEPS])


# --------------------------------------------------------------------------- guided flow

def flow_navigation(events: DataFrame, staged_visits: DataFrame, category: str = "quiz") -> DataFrame:
    """Per step of a guided flow (custom events of one category, labelled step_N):
    visits reaching it, visits going on to a later step, click-through rate, entry
    pages, sign-ups, checkouts and abandonment (the visit's last event is this step)."""
    e = events.filter(F.col("visit_id").isNotNull())
    step_no = F.regexp_extract(F.col("props.label"), r"^step_(\d+)$", 1)
    flow = e.filter((F.col("name") == "custom_event") & (F.col("props.category") == category)
                    & (step_no != "")).select("visit_id", step_no.cast("int").alias("step"), "occurred_at", "event_id")
    last = e.groupBy("visit_id").agg(F.max_by(F.struct("name", F.col("props.category").alias("category"),
                                                       F.col("props.label").alias("label")),
                                              F.struct("occurred_at", "event_id")).alias("_last"),
                                     F.max("occurred_at").alias("_last_at"),
                                     F.bool_or(F.col("name") == "signed_up").alias("_signup"),
                                     F.bool_or(F.col("name") == "started_checkout").alias("_checkout"))
    per_visit = flow.groupBy("visit_id").agg(F.collect_set("step").alias("_steps"))
    v = per_visit.join(last, "visit_id").join(staged_visits.select("visit_id", "landing_path"), "visit_id", "left")
    last_step = F.when((F.col("_last.name") == "custom_event") & (F.col("_last.category") == category),
                       F.regexp_extract(F.col("_last.label"), r"^step_(\d+)$", 1).cast("int"))
    rows = v.select("visit_id", "landing_path", "_signup", "_checkout", last_step.alias("_abandoned_at"),
                    "_steps", F.explode("_steps").alias("step"))
    rows = rows.withColumn("_continued", F.array_max("_steps") > F.col("step"))
    a = rows.groupBy("step").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("_continued").alias("continued"),
        F.count_distinct("landing_path").alias("entry_pages"),
        F.count_if(F.coalesce("_signup", F.lit(False))).alias("signups"),
        F.count_if(F.coalesce("_checkout", F.lit(False))).alias("checkouts"),
        F.count_if(F.col("_abandoned_at") == F.col("step")).alias("abandoned"))
    return a.select("step", "visits", "continued", (F.col("continued") / F.col("visits")).alias("click_through_rate"),
                    "entry_pages", "signups", "checkouts", "abandoned",
                    (F.col("abandoned") / F.col("visits")).alias("abandon_rate"))
