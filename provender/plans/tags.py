"""Marketing tags of customers: those a table defines, and those read off the profile.

A defined tag is a list of bounds on named measures.  The definitions are configuration of
some hundred rows; they become one expression, so all tags come from one pass over the
customers instead of one query each.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from provender.functions.dates import utc_date


@dataclass(frozen=True)
class TagRule:
    """One marketing tag: emitted for every customer whose predicate is true."""

    key: str
    purpose: str
    definition: str
    predicate: Column
    value: Column | None = None


def tag_measures(members: DataFrame, memberships: DataFrame, activity: DataFrame, segments: DataFrame,
                 affinity: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per member with ``measures``, a map from name to number.

    Holds the counts and revenue of ``activity``, the flags of ``segments`` (as 0 or 1),
    subscription counts, days since sign-up, and ``revenue:X`` and ``orders:X`` for each
    category X of ``affinity`` that the customer bought.
    """
    subscriptions = memberships.groupBy("customer_id").agg(
        F.count("*").alias("subscription_count"), F.count("cancelled_at").alias("cancelled_count"),
        F.max(F.col("cancelled_at").isNull().cast("int")).alias("has_open"))
    categories = affinity.groupBy("customer_id").agg(F.expr("""map_from_entries(flatten(collect_list(array(
        struct(concat('revenue:', category) as name, double(revenue) as number),
        struct(concat('orders:', category) as name, double(orders) as number)))))""").alias("_categories"))
    known = [*(c for c in activity.columns if c.startswith(("lifetime", "orders_", "revenue_", "avg"))),
             *(c for c in segments.columns if c != "customer_id"), "subscription_count", "cancelled_count", "has_open", "tenure_days"]
    joined = members.select("customer_id", F.datediff(F.lit(as_of), utc_date("created_at")).alias("tenure_days"))
    for part in (activity, segments, subscriptions, categories):
        joined = joined.join(part, "customer_id", "left")
    fixed = F.create_map(*(x for c in known for x in (F.lit(c), F.coalesce(F.col(c).cast("double"), F.lit(0.0)))))
    return joined.select("customer_id", F.map_concat(
        fixed, F.coalesce("_categories", F.expr("cast(map() as map<string, double>)"))).alias("measures"))


def defined_tags(definitions: list[Row]) -> list[TagRule]:
    """Rules over ``measures`` from rows of ``tag_key, purpose, definition, value_measure, rules``.

    All bounds of a tag must hold, both ends included; a measure that a customer lacks is 0.
    """

    def measure(name: str) -> Column:
        return F.coalesce(F.col("measures")[name], F.lit(0.0))

    out = []
    for row in sorted(definitions, key=lambda r: r.tag_key):
        holds = F.lit(True)
        for rule in row.rules or ():
            if rule.min_value is not None:
                holds = holds & (measure(rule.measure) >= rule.min_value)
            if rule.max_value is not None:
                holds = holds & (measure(rule.measure) <= rule.max_value)
        value = None if row.value_measure is None else F.round(measure(row.value_measure), 2)
        out.append(TagRule(row.tag_key, row.purpose, row.definition, holds, value))
    return out


def profile_tags() -> list[TagRule]:
    """Tags over the profile row (see ``customer_profile``)."""
    return [
        TagRule("email_opt_in", "channel", "Agreed to marketing email", F.col("email_opt_in")),
        TagRule("device", "channel", "Device of the latest visit", F.col("latest_device").isNotNull(), F.col("latest_device")),
        TagRule("was_referred", "acquisition", "Signed up through another customer", F.col("was_referred")),
        TagRule("referrer", "advocacy", "Referred other customers", F.col("referrals_sent") > 0, F.col("referrals_sent")),
        TagRule("customer_type", "user_segment", "Type of the account", F.col("customer_type").isNotNull(), F.col("customer_type")),
    ]


def apply_tags(customers: DataFrame, rules: list[TagRule]) -> DataFrame:
    """One row per customer and tag that holds: ``customer_id, tag_id, tag_key, tag_value, purpose, definition``.

    ``tag_id`` is a hash of the key, so it stays the same when tags are added.
    """
    entries = [F.when(F.coalesce(r.predicate, F.lit(False)), F.struct(
        F.xxhash64(F.lit(r.key)).alias("tag_id"), F.lit(r.key).alias("tag_key"),
        (r.value if r.value is not None else F.lit(None)).cast("string").alias("tag_value"),
        F.lit(r.purpose).alias("purpose"), F.lit(r.definition).alias("definition"))) for r in rules]
    return customers.select("customer_id", F.inline(F.array_compact(F.array(*entries))))
