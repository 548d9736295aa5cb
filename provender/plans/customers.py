"""Customer and subscription analyses: activity, cadence, promotions, subscription
history, lifecycle segments, lifetime value, the weekly retention bridge,
subscription movements and the ad-audience export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.dates import months_between_boundaries, month_start, utc_date, week_start_sunday
from provender.functions.text import clean_code, strip_ws
from provender.functions.units import MONEY, to_money
from provender.operators.intervals import any_span_contains
from provender.operators.windows import global_row_number, ntile_from_row_number
from provender.sources.staging import not_true


def _day_start(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def _valid(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull())


# --------------------------------------------------------------------------- activity

CUSTOMER_ACTIVITY_COLUMNS = ("customer_id", "first_order_at", "last_order_at", "lifetime_orders", "lifetime_revenue",
                             "orders_90d", "revenue_90d", "orders_365d", "revenue_365d", "avg_order_value",
                             "cohort_month", "is_active", "revenue_percentile")


def customer_activity(valid_with_revenue: DataFrame, as_of: dt.date, percentiles: int = 100) -> DataFrame:
    """Per buying customer: lifetime and trailing counts and revenue, cohort, average
    order value and a revenue percentile within active and inactive customers.

    ``valid_with_revenue``: valid orders with ``customer_id``, ``created_at`` and ``net_revenue``.
    """
    end = _day_start(as_of)
    o = valid_with_revenue.filter(F.col("created_at") < end)

    def window_days(n: int) -> Column:
        return F.col("created_at") >= _day_start(as_of - dt.timedelta(days=n))

    zero = F.lit(0).cast(MONEY)
    a = o.groupBy("customer_id").agg(
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("lifetime_orders"), F.sum("net_revenue").alias("lifetime_revenue"),
        F.count_if(window_days(90)).alias("orders_90d"),
        F.coalesce(F.sum(F.when(window_days(90), F.col("net_revenue"))), zero).alias("revenue_90d"),
        F.count_if(window_days(365)).alias("orders_365d"),
        F.coalesce(F.sum(F.when(window_days(365), F.col("net_revenue"))), zero).alias("revenue_365d"),
    )
    a = a.select(
        "customer_id", "first_order_at", "last_order_at", "lifetime_orders",
        F.col("lifetime_revenue").cast(MONEY).alias("lifetime_revenue"), "orders_90d",
        F.col("revenue_90d").cast(MONEY).alias("revenue_90d"), "orders_365d",
        F.col("revenue_365d").cast(MONEY).alias("revenue_365d"),
        to_money(F.col("lifetime_revenue") / F.col("lifetime_orders")).alias("avg_order_value"),
        month_start(utc_date("first_order_at")).alias("cohort_month"),
        (F.col("orders_365d") > 0).alias("is_active"),
    )
    ranked = global_row_number(a, ["is_active"], ["lifetime_revenue", "customer_id"], out="_rn", group_size="_n")
    ranked = ranked.withColumn("revenue_percentile", ntile_from_row_number(F.col("_rn"), F.col("_n"), percentiles))
    return ranked.select(*CUSTOMER_ACTIVITY_COLUMNS)


def purchase_cadence(valid_orders: DataFrame) -> DataFrame:
    """Mean days between consecutive valid orders, overall and within subscription
    and one-off orders (each class filtered before pairing), and days to the second."""
    o = valid_orders.select("customer_id", "order_id", "order_type", utc_date("created_at").alias("_day"),
                            "created_at")
    w_all = Window.partitionBy("customer_id").orderBy("created_at", "order_id")
    w_cls = Window.partitionBy("customer_id", "order_type").orderBy("created_at", "order_id")
    o = (o.withColumn("_gap", F.datediff("_day", F.lag("_day").over(w_all)))
         .withColumn("_cls_gap", F.datediff("_day", F.lag("_day").over(w_cls)))
         .withColumn("_n", F.row_number().over(w_all)))
    a = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.avg("_gap").alias("mean_gap_days"),
        F.avg(F.when(F.col("order_type") == "SUBSCRIPTION", F.col("_cls_gap"))).alias("mean_gap_subscription"),
        F.avg(F.when(F.col("order_type") == "ALC", F.col("_cls_gap"))).alias("mean_gap_alc"),
        F.max(F.when(F.col("_n") == 2, F.col("_gap"))).cast("int").alias("days_to_second"),
    )
    return a.filter(F.col("_orders") >= 2).drop("_orders")


def order_top_promotion(order_credits: DataFrame) -> DataFrame:
    """Per order: the live credit with a promotion and the largest discount (ties to
    the lower promotion_id)."""
    c = order_credits.filter(not_true("deleted") & F.col("promotion_id").isNotNull() & F.col("order_id").isNotNull())
    top = F.min_by(F.struct(F.col("promotion_id").alias("pid"), clean_code("promotion_source").alias("src")),
                   F.struct((-F.col("discount_cents")).alias("d"), F.col("promotion_id").alias("p")))
    return c.groupBy("order_id").agg(top.alias("_top")).select(
        "order_id", F.col("_top.pid").alias("promotion_id"), F.col("_top.src").alias("promotion_source"))


def acquisition_promotion(staged_orders: DataFrame, order_credits: DataFrame) -> DataFrame:
    key = F.struct("created_at", "order_id")
    completed = staged_orders.filter(F.col("completed_at").isNotNull()).groupBy("customer_id") \
        .agg(F.min_by("order_id", key).alias("first_order_id"))
    latest = _valid(staged_orders).groupBy("customer_id").agg(F.max_by("order_id", key).alias("latest_order_id"))
    promos = order_top_promotion(order_credits)
    first_p = promos.select(F.col("order_id").alias("first_order_id"), F.col("promotion_id").alias("first_promotion_id"),
                            F.col("promotion_source").alias("first_promotion_source"))
    last_p = promos.select(F.col("order_id").alias("latest_order_id"),
                           F.col("promotion_id").alias("latest_promotion_id"),
                           F.col("promotion_source").alias("latest_promotion_source"))
    c = completed.join(latest, "customer_id", "full")
    c = c.join(first_p, "first_order_id", "left").join(last_p, "latest_order_id", "left")
    return c.select("customer_id", "first_order_id", "first_promotion_id", "first_promotion_source",
                    "latest_order_id", "latest_promotion_id", "latest_promotion_source")


# --------------------------------------------------------------------------- subscriptions

ACTIVE_SUBSCRIPTION_DAYS = 90


def subscription_history(memberships: DataFrame, staged_orders: DataFrame, as_of: dt.date) -> DataFrame:
    m = memberships.groupBy("customer_id").agg(
        F.min_by("subscription_id", F.struct("created_at", "subscription_id")).alias("first_subscription_id"),
        F.min("created_at").alias("first_subscribed_at"),
        F.max_by("subscription_id", F.struct("created_at", "subscription_id")).alias("current_subscription_id"),
        F.count(F.lit(1)).alias("subscription_count"),
        F.count_if(F.col("cancelled_at").isNotNull()).alias("cancelled_count"),
        F.bool_or(F.col("cancelled_at").isNull()).alias("has_open"),
        F.max("cancelled_at").alias("_last_cancel"),
    )
    end = F.when(F.col("has_open"), F.lit(as_of)).otherwise(utc_date("_last_cancel"))
    start = _day_start(as_of - dt.timedelta(days=ACTIVE_SUBSCRIPTION_DAYS))
    recent = (_valid(staged_orders)
              .filter((F.col("order_type") == "SUBSCRIPTION") & (F.col("created_at") >= start)
                      & (F.col("created_at") < _day_start(as_of)))
              .select("customer_id").distinct().withColumn("_recent", F.lit(True)))
    m = m.join(recent, "customer_id", "left")
    return m.select(
        "customer_id", "first_subscription_id", "first_subscribed_at", "current_subscription_id",
        "subscription_count", "cancelled_count", "has_open",
        F.datediff(end, utc_date("first_subscribed_at")).cast("int").alias("tenure_days"),
        months_between_boundaries(end, "first_subscribed_at").cast("int").alias("tenure_months"),
        F.coalesce(F.col("_recent"), F.lit(False)).alias("is_active"),
    )


# Days without a subscription order after which a subscriber counts as lapsed, by renewal period.
RENEWAL_LAPSE_DAYS = {"EVERY_2_WEEKS": 45, "EVERY_6_WEEKS": 100}
DEFAULT_LAPSE_DAYS = 70


def lifecycle_segments(members: DataFrame, memberships: DataFrame, staged_orders: DataFrame,
                       as_of: dt.date) -> DataFrame:
    end = _day_start(as_of)
    asof = F.lit(as_of)
    mem = members.filter(F.col("created_at") < end).select("customer_id", "created_at")
    valid = _valid(staged_orders).filter(F.col("created_at") < end)
    last = valid.groupBy("customer_id").agg(
        F.max("created_at").alias("_last_order"),
        F.max(F.when(F.col("order_type") == "SUBSCRIPTION", F.col("created_at"))).alias("_last_sub_order"))
    subs = memberships.groupBy("customer_id").agg(
        F.bool_or(F.col("cancelled_at").isNull()).alias("_open"),
        F.max_by(clean_code("renew_period"), F.when(F.col("cancelled_at").isNull(),
                                                    F.struct("created_at", "subscription_id"))).alias("_period"))
    d = mem.join(last, "customer_id", "left").join(subs, "customer_id", "left")
    age = F.datediff(asof, utc_date("created_at"))
    lead = F.col("_last_order").isNull()
    since = F.datediff(asof, utc_date("_last_order"))
    limit = F.lit(DEFAULT_LAPSE_DAYS)
    for period, days in RENEWAL_LAPSE_DAYS.items():
        limit = F.when(F.col("_period") == period, F.lit(days)).otherwise(limit)
    subscriber = F.coalesce(F.col("_open"), F.lit(False))
    sub_since = F.datediff(asof, utc_date("_last_sub_order"))
    sub_active = subscriber & F.coalesce(sub_since <= limit, F.lit(False))

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return d.select(
        "customer_id",
        flag(lead & (age <= 15)).alias("lead_hot"),
        flag(lead & (age >= 15) & (age <= 45)).alias("lead_warm"),
        flag(lead & (age > 45)).alias("lead_cold"),
        flag(~lead & (since < 90)).alias("buyer_recent"),
        flag(~lead & (since >= 90) & (since < 180)).alias("buyer_lapsed"),
        flag(~lead & (since >= 180) & (since < 365)).alias("buyer_dormant"),
        flag(sub_active).alias("subscriber_active"),
        flag(subscriber & ~sub_active).alias("subscriber_lapsed"),
        flag(F.col("_open").isNotNull() & ~F.col("_open")).alias("cancelled_subscriber"),
    )


def cohort_ltv(valid_with_waterfall: DataFrame, members: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per valid order of a known member: age from sign-up and first subscription and
    revenue without new-member and loyalty discounts."""
    first_sub = memberships.groupBy("customer_id").agg(F.min("created_at").alias("_first_sub"))
    m = members.select("customer_id", F.col("created_at").alias("_signed_up"))
    o = valid_with_waterfall.join(m, "customer_id", "inner").join(first_sub, "customer_id", "left")
    months = "(year({a}) * 12 + month({a})) - (year({b}) * 12 + month({b}))"
    sub_known = "_first_sub is not null and _first_sub <= created_at"
    return o.selectExpr(
        "order_id", "customer_id", "created_at",
        "trunc(to_date(_signed_up), 'month') as cohort_month",
        "cast(datediff(to_date(created_at), to_date(_signed_up)) as int) as customer_age_days",
        f"cast({months.format(a='to_date(created_at)', b='to_date(_signed_up)')} as int) as customer_age_months",
        f"cast(case when {sub_known} then datediff(to_date(created_at), to_date(_first_sub)) end as int) "
        "as subscription_age_days",
        f"cast(case when {sub_known} then {months.format(a='to_date(created_at)', b='to_date(_first_sub)')} end "
        "as int) as subscription_age_months",
        "cast(net_revenue as decimal(18,2)) as net_revenue",
        "cast(net_revenue - new_member - loyalty_item - loyalty_order as decimal(18,2)) as adjusted_revenue",
    )


# --------------------------------------------------------------------------- retention

def retention_bridge(valid_with_revenue: DataFrame, first_week: dt.date, as_of: dt.date,
                     lookback_days: int = 90) -> DataFrame:
    """Weekly bridge of active customers (active at T = a valid order in [T - L, T)).

    Each order is expanded only to the week boundaries it keeps its customer active
    at (about L / 7 of them), never to the whole calendar; per customer and week the
    start and end states come from one aggregation, with no self-join.
    """
    o = valid_with_revenue.select("customer_id", "created_at", "net_revenue")
    first_b = F.date_add(week_start_sunday(utc_date("created_at")), 7)
    last_b = utc_date(F.col("created_at") + F.expr(f"INTERVAL {lookback_days} DAYS"))
    active = (o.select("customer_id", F.explode(F.sequence(first_b, last_b, F.expr("INTERVAL 7 DAYS")))
                       .alias("boundary"))
              .filter(F.col("boundary").isNotNull()).distinct())
    states = (active.select("customer_id", F.col("boundary").alias("week_start"), F.lit(1).alias("s"),
                            F.lit(0).alias("e"))
              .unionByName(active.select("customer_id", F.date_sub("boundary", 7).alias("week_start"),
                                         F.lit(0).alias("s"), F.lit(1).alias("e"))))
    per_customer = states.groupBy("customer_id", "week_start").agg(F.max("s").alias("s"), F.max("e").alias("e"))
    bridge = per_customer.groupBy("week_start").agg(
        F.count_if(F.col("s") == 1).alias("active_start"),
        F.count_if(F.col("e") == 1).alias("active_end"),
        F.count_if((F.col("e") == 1) & (F.col("s") == 0)).alias("_gained"),
        F.count_if((F.col("s") == 1) & (F.col("e") == 0)).alias("_lost"))
    firsts = (o.groupBy("customer_id").agg(F.min("created_at").alias("_first"))
              .groupBy(week_start_sunday(utc_date("_first")).alias("week_start")).agg(F.count(F.lit(1)).alias("new")))
    weekly = o.groupBy(week_start_sunday(utc_date("created_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("revenue"))
    last_week = week_start_sunday(F.lit(as_of - dt.timedelta(days=1)))
    spine = o.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_week), last_week, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    b = spine.join(bridge, "week_start", "left").join(firsts, "week_start", "left").join(weekly, "week_start", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return b.select(
        "week_start", z("active_start").alias("active_start"), z("new").alias("new"),
        (z("_gained") - z("new")).alias("reactivated"), (-z("_lost")).alias("churned"),
        z("active_end").alias("active_end"), z("orders").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))


SUBSCRIPTION_GRAINS = ("day", "week", "month")


def _period(grain: str, d: Column) -> Column:
    if grain == "day":
        return d
    if grain == "week":
        return week_start_sunday(d)
    return F.trunc(d, "month")


def subscription_movements(memberships: DataFrame) -> DataFrame:
    """Opened (+1) and cancelled (-1) subscriptions per day, Sunday week and month,
    with the running count of open subscriptions; empty periods included."""
    moves = (memberships.select(utc_date("created_at").alias("d"), F.lit(1).alias("o"), F.lit(0).alias("c"))
             .unionByName(memberships.filter(F.col("cancelled_at").isNotNull())
                          .select(utc_date("cancelled_at").alias("d"), F.lit(0).alias("o"), F.lit(-1).alias("c"))))
    bounds = memberships.agg(
        F.min(utc_date("created_at")).alias("lo"),
        F.greatest(F.max(utc_date("created_at")), F.max(utc_date("cancelled_at"))).alias("hi"))
    out = None
    for grain in SUBSCRIPTION_GRAINS:
        step = {"day": "INTERVAL 1 DAYS", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTHS"}[grain]
        spine = bounds.select(F.explode(F.sequence(_period(grain, F.col("lo")), _period(grain, F.col("hi")),
                                                   F.expr(step))).alias("period_start"))
        agg = moves.groupBy(_period(grain, F.col("d")).alias("period_start")).agg(
            F.sum("o").alias("opened"), F.sum("c").alias("cancelled"))
        g = spine.join(agg, "period_start", "left").select(
            F.lit(grain).alias("grain"), "period_start",
            F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
            F.coalesce("cancelled", F.lit(0)).cast("bigint").alias("cancelled"))
        out = g if out is None else out.unionByName(g)
    out = out.withColumn("net", F.col("opened") + F.col("cancelled"))
    w = Window.partitionBy("grain").orderBy("period_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("open_at_end", F.sum("net").over(w))


# --------------------------------------------------------------------------- audiences

EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$"


def normalized_phone(c: Column) -> Column:
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return (F.when(F.length(digits) == 10, digits)
            .when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)))


def audience_export(members: DataFrame, memberships: DataFrame, staged_orders: DataFrame) -> DataFrame:
    email = F.lower(strip_ws("email"))
    postal = F.substring(strip_ws("postal_code"), 1, 5)
    buyers = _valid(staged_orders).select("customer_id").distinct().withColumn("is_buyer", F.lit(True))
    subs = memberships.filter(F.col("cancelled_at").isNull()).select("customer_id").distinct() \
        .withColumn("is_subscriber", F.lit(True))
    m = (members.select("customer_id", email.alias("email"), normalized_phone(F.col("phone")).alias("phone"),
                        F.when(postal.rlike(r"^[0-9]{5}$"), postal).alias("postal_code"))
         .filter(F.col("email").rlike(EMAIL_PATTERN)))
    m = m.join(buyers, "customer_id", "left").join(subs, "customer_id", "left")
    return m.select("email", "phone", "postal_code", F.coalesce("is_buyer", F.lit(False)).alias("is_buyer"),
                    F.coalesce("is_subscriber", F.lit(False)).alias("is_subscriber")).distinct()


# --------------------------------------------------------------------------- profile

def customer_profile(members: DataFrame, memberships: DataFrame, staged_orders: DataFrame,
                     visits: DataFrame) -> DataFrame:
    """The wide customer row: type, member flags, latest browser identity, orders,
    referrals sent and redeemed, and the email preference with the newest of its three
    timestamps (opt-in change, profile update, sign-up)."""
    subs = memberships.groupBy("customer_id").agg(
        F.bool_or(F.col("cancelled_at").isNull()).alias("is_subscriber"),
        F.min("created_at").alias("first_subscribed_at"))
    valid = _valid(staged_orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("valid_orders"), F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"))
    identity = visits.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max_by(F.struct(F.col("visitor_token").alias("token"), clean_code("device_type").alias("device")),
                 F.struct("started_at", "visit_id")).alias("_latest"),
        F.count(F.lit(1)).alias("visits"))
    referred = members.filter(F.col("referred_by_customer_id").isNotNull()) \
        .select(F.col("customer_id").alias("_referred"), F.col("referred_by_customer_id").alias("customer_id"))
    buyers = _valid(staged_orders).select(F.col("customer_id").alias("_referred")).distinct() \
        .withColumn("_bought", F.lit(True))
    referrals = referred.join(buyers, "_referred", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("referrals_sent"), F.count_if(F.coalesce("_bought", F.lit(False))).alias("referrals_redeemed"))
    m = (members.join(subs, "customer_id", "left").join(valid, "customer_id", "left")
         .join(identity, "customer_id", "left").join(referrals, "customer_id", "left"))

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return m.select(
        "customer_id", clean_code("customer_type").alias("customer_type"),
        F.lower(strip_ws("email")).alias("email"), "created_at",
        F.coalesce("is_subscriber", F.lit(False)).alias("is_subscriber"),
        F.col("first_subscribed_at").isNotNull().alias("ever_subscribed"), "first_subscribed_at",
        n("valid_orders").alias("valid_orders"), "first_order_at", "last_order_at",
        F.col("_latest.token").alias("latest_visitor_token"), F.col("_latest.device").alias("latest_device"),
        n("visits").alias("visits"),
        F.col("referred_by_customer_id").isNotNull().alias("was_referred"),
        n("referrals_sent").alias("referrals_sent"), n("referrals_redeemed").alias("referrals_redeemed"),
        F.col("email_opt_in").alias("email_opt_in"),
        F.greatest("email_opt_in_at", "updated_at", "created_at").alias("email_preference_at"),
    )


# --------------------------------------------------------------------------- order buckets

ORDER_BUCKET_CLASSES = ("SUBSCRIPTION", "MEMBER_ALC", "ALC", "GIFT", "GIFT_CARD")


def order_buckets(staged_orders: DataFrame, memberships: DataFrame, holiday_from: tuple[int, int] = (11, 15),
                  holiday_to: tuple[int, int] = (12, 31)) -> DataFrame:
    """One of twenty marketing buckets per valid order: new or repeat, the order class
    (subscription, one-off by a member, one-off, gift, gift card) and whether it fell
    in the holiday season; NULL for other orders (bulk, unpaid, cancelled)."""
    o = _valid(staged_orders).select("order_id", "customer_id", "order_type", "created_at")
    o = any_span_contains(o, memberships, [("customer_id", "customer_id")], "created_at", "created_at",
                          "cancelled_at", "_member")
    w = Window.partitionBy("customer_id").orderBy("created_at", "order_id")
    o = o.withColumn("_new", F.row_number().over(w) == 1)
    cls = (F.when(F.col("order_type") == "SUBSCRIPTION", "SUBSCRIPTION")
           .when((F.col("order_type") == "ALC") & F.col("_member"), "MEMBER_ALC")
           .when(F.col("order_type") == "ALC", "ALC")
           .when(F.col("order_type") == "GIFT", "GIFT")
           .when(F.col("order_type") == "GIFT_CARD", "GIFT_CARD"))
    md = F.month(utc_date("created_at")) * 100 + F.dayofmonth(utc_date("created_at"))
    holiday = (md >= holiday_from[0] * 100 + holiday_from[1]) & (md <= holiday_to[0] * 100 + holiday_to[1])
    label = F.concat_ws("_", F.when(F.col("_new"), "NEW").otherwise("REPEAT"), cls,
                        F.when(holiday, F.lit("HOLIDAY")).otherwise(F.lit("REGULAR")))
    labelled = o.select("order_id", F.when(cls.isNotNull(), label).alias("bucket"), "_new", "_member")
    return staged_orders.select("order_id", "customer_id", "created_at").join(labelled, "order_id", "left").select(
        "order_id", "customer_id", "created_at", "bucket",
        F.col("_new").alias("is_new_customer"), F.col("_member").alias("member_at_order"))


# --------------------------------------------------------------------------- erasure

def suppress_erasure_requests(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Members minus those who asked for erasure: a request names its customer by the
    ``token`` parameter of its link, else by email (trimmed, case ignored)."""
    token = F.regexp_extract("link", r"[?&]token=([^&#]+)", 1)
    r = requests.select(F.when(token != "", token).alias("_token"), F.lower(strip_ws("email")).alias("_email"))
    by_token = members.join(r.filter(F.col("_token").isNotNull()), members["token"] == F.col("_token"), "left_semi")
    by_email = members.join(r.filter(F.col("_token").isNull() & F.col("_email").isNotNull()),
                            F.lower(strip_ws(members["email"])) == F.col("_email"), "left_semi")
    erased = by_token.select("customer_id").unionByName(by_email.select("customer_id")).distinct()
    return members.join(erased, "customer_id", "left_anti")


def retention_by_day(valid_orders: DataFrame, as_of: dt.date, lookbacks: tuple[int, ...] = (90, 180)) -> DataFrame:
    """Daily bridge of active customers, for members and one-off buyers and for each look-back.

    A customer is active at the start of a day if an order of that kind was placed in the
    ``lookback_days`` days before.  Orders whose look-backs meet form one span of activity, so
    a customer adds two events per span, however many orders it holds: ``new`` or
    ``reactivated`` on the day of its first order, ``churned`` (negative) on the day after which
    the last order is too old.  Every day from the first order to the day before ``as_of`` has a
    row, and active_end = active_start + new + reactivated + churned.
    """
    group = ["audience", "lookback_days"]
    looks = ", ".join(map(str, lookbacks))
    days = valid_orders.filter(F.col("created_at") < F.to_timestamp(F.lit(as_of))).selectExpr(
        "customer_id", "if(order_type <=> 'SUBSCRIPTION', 'MEMBER', 'ONE_OFF') as audience", "to_date(created_at) as day") \
        .distinct().selectExpr("*", f"explode(array({looks})) as lookback_days")
    line = Window.partitionBy("customer_id", *group).orderBy("day")
    spans = days.withColumns({"before": F.lag("day").over(line), "after": F.lead("day").over(line)})
    events = spans.selectExpr(*group, """inline(array_compact(array(
        if(before is null, struct(day, 1 as new, 0 as reactivated, 0 as churned), null),
        if(date_diff(day, before) > lookback_days, struct(day, 0 as new, 1 as reactivated, 0 as churned), null),
        if(after is null or date_diff(after, day) > lookback_days,
           struct(date_add(day, lookback_days) as day, 0 as new, 0 as reactivated, -1 as churned), null))))""")
    moves = events.filter(F.col("day") < F.lit(as_of)).groupBy(*group, "day").agg(
        *(F.sum(c).alias(c) for c in ("new", "reactivated", "churned")))
    grid = days.groupBy(*group).agg(F.min("day").alias("_from")).select(
        *group, F.explode(F.sequence("_from", F.lit(as_of - dt.timedelta(days=1)))).alias("day"))
    total = "sum(new + reactivated + churned) over (partition by audience, lookback_days order by day)"
    return grid.join(moves, [*group, "day"], "left").fillna(0).selectExpr(
        "day", *group, f"{total} - (new + reactivated + churned) as active_start", "new", "reactivated", "churned", f"{total} as active_end")
