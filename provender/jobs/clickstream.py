"""Clickstream and experiment jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from provender.jobs.customers import valid_orders_with_revenue
from provender.jobs.orders import OrderFacts
from provender.operators.graph import bipartite_components
from provender.plans import clickstream as pk
from provender.session import fresh_path
from provender.sources import staging as st
from provender.sources.raw import read_raw
from provender.sources.writers import overwrite_recent_partitions, upsert_since_watermark, write_partitioned, write_table

AS_OF = dt.date(2025, 1, 1)


class Clicks(OrderFacts):
    """Unique visits and parsed unique events of one folder, built lazily."""

    @property
    def visits(self) -> DataFrame:
        return st.unique_visits(self.raw.web_visits)

    @property
    def events(self) -> DataFrame:
        return st.parse_event_properties(st.unique_events(self.raw.web_events))

    @property
    def staged_visits(self) -> DataFrame:
        return st.stage_visits(self.raw.web_visits)

    def activity(self) -> DataFrame:
        return pk.visit_activity(self.events)

    def flags(self) -> DataFrame:
        valid = self.orders.filter(F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull())
        return pk.visit_flags(self.visits, self.activity(), valid)


def stage_visits(spark: SparkSession, root: str) -> DataFrame:
    """Stitch the two visit feeds, stage them and write the staged visits table."""
    path = fresh_path(spark, "stage_visits")
    write_table(Clicks(spark, root).staged_visits, path)
    return spark.read.parquet(path)


EVENT_CLUSTER = ("visit_id", "customer_id", "event_name")


def stage_site_events(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the typed, sequenced events table (the rows the stored table holds)."""
    return site_events(Clicks(spark, root).raw.web_events)


def build_site_events_table(spark: SparkSession, root: str, path: str) -> dt.date | None:
    """Write the events table partitioned by UTC day, clustered by visit, customer and
    event name inside each day (the initial full build).  Returns the latest day."""
    days = Observation()
    events = site_events(read_raw(spark, root, "web_events")).observe(days, F.max("event_date").alias("last"))
    write_partitioned(events, path, "event_date", EVENT_CLUSTER)
    return days.get["last"]


def refresh_site_events_table(spark: SparkSession, root: str, path: str, as_of: dt.date, days: int = 2) -> str:
    """The daily run: recompute the ``days`` latest day partitions up to ``as_of`` from
    the input and replace exactly those (a listed day with no rows becomes empty).
    Returns the table's path, a new one if the columns changed."""
    events = site_events(read_raw(spark, root, "web_events"), as_of - dt.timedelta(days=days - 1), as_of)
    return overwrite_recent_partitions(spark, events, path, "event_date", as_of, days=days,
                                       new_path=fresh_path(spark, "site_events"), cluster=EVENT_CLUSTER)


def stored_site_events(spark: SparkSession, root: str) -> DataFrame:
    """Build the events table, run the refresh of its two latest days and read it back."""
    path = fresh_path(spark, "site_events")
    last = build_site_events_table(spark, root, path)
    table = spark.read.parquet(refresh_site_events_table(spark, root, path, last) if last else path)
    return table.select(stage_site_events(spark, root).columns)


def site_events(web_events: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Typed events with their place in the visit; with ``first`` and ``last``, only the events of these days.

    Replays of an event are identical, so other days are dropped before rows are compared and parsed.
    """
    whole = None
    if first and last:
        whole = st.unique_events(web_events)
        start, end = (F.lit(day).cast("timestamp") for day in (first, last + dt.timedelta(days=1)))
        web_events = web_events.filter((F.col("occurred_at") >= start) & (F.col("occurred_at") < end))
    flat = st.flatten_events(st.unique_events(web_events))
    return pk.sequence_events(flat, whole).select(
        "event_id", "visit_id", "customer_id", "event_name", "occurred_at", "received_at", "event_date",
        "page_url", "offer_id", "price", "quantity", "order_id", "reason", "changed_by", "is_member",
        "sequence_number")


def classify_channels(spark: SparkSession, root: str) -> DataFrame:
    return pk.classify_channels(Clicks(spark, root).staged_visits)


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    return pk.visit_sessions(Clicks(spark, root).visits)


def visit_activity(spark: SparkSession, root: str) -> DataFrame:
    return Clicks(spark, root).activity()


def visit_flags(spark: SparkSession, root: str) -> DataFrame:
    return Clicks(spark, root).flags().select(*pk.VISIT_FLAG_COLUMNS)


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    return pk.checkout_funnel(c.visits, c.events)


def cart_events(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    return pk.cart_events(c.events, c.raw.offer_components)


def experiment_assignments(spark: SparkSession, root: str) -> DataFrame:
    return pk.experiment_assignments(Clicks(spark, root).events, AS_OF)


def experiment_population(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    return pk.experiment_population(c.events, c.visits, c.raw.memberships)


def experiment_conversion(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    population = pk.experiment_population(c.events, c.visits, c.raw.memberships)
    valid = valid_orders_with_revenue(c).join(c.orders.select("order_id", "visit_id"), "order_id")
    return pk.experiment_conversion(population, c.visits, valid)


def filter_changes(spark: SparkSession, root: str) -> DataFrame:
    return pk.filter_changes(Clicks(spark, root).events)


def cancellation_reasons(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    return pk.cancellation_reasons(c.events, c.raw.memberships)


def customer_attribution(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    staged = c.staged_visits
    return pk.customer_attribution(c.raw.members, c.visits, st.current_orders(c.raw.shop_orders), staged,
                                   pk.classify_channels(staged))


def suspicious_addresses(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    return pk.suspicious_addresses(c.visits, c.raw.shop_orders, AS_OF)


def web_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    staged = c.staged_visits
    return pk.web_traffic_daily(staged, pk.classify_channels(staged), c.flags())


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return pk.approx_daily_visitors(Clicks(spark, root).visits)


def visitor_identity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Browsers and accounts seen together in visits, linked into identities."""
    c = Clicks(spark, root)
    v = c.visits.select("visitor_token", "customer_id")
    tokens, customers = bipartite_components(v, "visitor_token", "customer_id")
    sizes_c = customers.groupBy("label").agg(F.count(F.lit(1)).alias("customers"))
    sizes_t = tokens.groupBy("label").agg(F.count(F.lit(1)).alias("tokens"))
    all_tokens = v.filter(F.col("visitor_token").isNotNull()).select("visitor_token").distinct()
    t = all_tokens.join(tokens, "visitor_token", "left").join(sizes_c, "label", "left").join(sizes_t, "label", "left")
    return t.select("visitor_token", F.col("label").alias("identity_id"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.coalesce("tokens", F.lit(1)).cast("bigint").alias("tokens"))


ATTRIBUTION_RUNS = (dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))


def _attribution_inputs(spark: SparkSession, root: str, as_of: dt.datetime):
    raw_visits = read_raw(spark, root, "web_visits").filter(F.col("started_at") < F.lit(as_of))
    orders = read_raw(spark, root, "shop_orders").filter(F.col("updated_at") < F.lit(as_of))
    return raw_visits, orders


def attribution_run(spark: SparkSession, root: str, target: DataFrame | None, as_of: dt.datetime) -> DataFrame:
    """One run of the attribution table with the data that arrived before ``as_of``.

    The first run builds every customer.  Later runs take the target's high-water mark
    (its latest activity time), recompute only customers with visits or order changes
    past it, and upsert them on customer_id.  Rows carry ``activity_through``, the
    latest visit or order change the row was computed from.
    """
    raw_visits, raw_orders = _attribution_inputs(spark, root, as_of)
    visits = st.unique_visits(raw_visits)
    staged = st.stage_visits(raw_visits)
    rows = pk.customer_attribution(read_raw(spark, root, "members"), visits, st.current_orders(raw_orders), staged,
                                   pk.classify_channels(staged))
    activity = (visits.filter(F.col("customer_id").isNotNull()).select("customer_id", F.col("started_at").alias("t"))
                .unionByName(raw_orders.select("customer_id", F.col("updated_at").alias("t")))
                .groupBy("customer_id").agg(F.max("t").alias("activity_through")))
    rows = rows.join(activity, "customer_id", "left")
    if target is None:
        return rows
    mark = target.agg(F.max("activity_through").alias("_mark"))
    touched = activity.join(mark, F.col("activity_through") > F.col("_mark"), "left_semi").select("customer_id")
    return upsert_since_watermark(target, rows.join(touched, "customer_id", "left_semi"), ["customer_id"])


def customer_attribution_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Two runs of the attribution table, each written to its own path; the second
    upserts past the first's high-water mark.  Equals a full build at the last run."""
    base = fresh_path(spark, "customer_attribution")
    target = None
    for i, as_of in enumerate(ATTRIBUTION_RUNS):
        rows = attribution_run(spark, root, target, as_of)
        write_table(rows, f"{base}/run={i}")
        target = spark.read.parquet(f"{base}/run={i}")
    return target.drop("activity_through")
