"""Streams equal their batch twins once the whole table has arrived."""

from pyspark.sql import functions as F

from provender.jobs import clickstream, orders
from provender.sources.raw import SCHEMAS
from provender.sources.staging import flatten_events, stage_payment_entries


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_funnel_counts_never_widen(spark, small):
    f = clickstream.checkout_funnel(spark, small)
    steps = ["s1_landed", "s2_product", "s3_cart", "s4_checkout", "s5_payment", "s6_order"]
    counts = [f.filter(F.col(s)).count() for s in steps]
    assert counts == sorted(counts, reverse=True)


def test_json_values_of_another_type_give_null(spark):
    """Made-up payloads with numbers and objects where text belongs."""
    events = spark.createDataFrame([(1, "custom_event", '{"category": "a", "action": 5, "url": 7, "order_id": 12, "reason": "x"}'),
                                    (2, "custom event", '{"category": "a", "url": "/u", "order_id": "13", "reason": {"a": 1}, "price": "5"}'),
                                    (3, "custom_event", "no json")], "event_id long, name string, properties string") \
        .selectExpr("*", "1L as visit_id", "1L as customer_id", "current_timestamp() as occurred_at", "current_timestamp() as received_at")
    got = flatten_events(events).select("event_id", "event_name", "page_url", "order_id", "reason", "price")
    assert _rows(got) == [(1, None, None, 12, "x", None), (2, "custom_event", "/u", 13, None, None), (3, None, None, None, None, None)]
    ledger = spark.createDataFrame([("e1", '{"status": 5, "payment_method_details": {"card": {"brand": "visa"}}}'),
                                    ("e2", '{"status": "paid", "payment_method_details": {"card": {"brand": 1}}}')], "entry_id string, payload string") \
        .selectExpr("*", "'c' as charge_id", "'charge' as kind", "100L as amount_cents", "0L as created_epoch")
    assert _rows(stage_payment_entries(ledger).select("entry_id", "status", "card_brand")) == [("e1", None, "visa"), ("e2", "paid", None)]
