"""Steps of a guided flow on events made up for the test."""

import datetime as dt

from provender.plans.clickstream import flow_navigation


def test_going_on_counts_across_missing_steps(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    steps = [(1, "step_0"), (1, "step_3"), (2, "step_0"), (3, "step_3")]
    events = spark.createDataFrame(
        [(i, visit, "custom_event", at + dt.timedelta(minutes=i), ("quiz", label)) for i, (visit, label) in enumerate(steps)],
        "event_id long, visit_id long, name string, occurred_at timestamp, props struct<category: string, label: string>")
    visits = spark.createDataFrame([(1, "/a"), (2, "/b"), (3, "/a")], "visit_id long, landing_path string")
    got = {r.step: (r.visits, r.continued, r.click_through_rate, r.abandoned) for r in flow_navigation(events, visits).collect()}
    assert got == {0: (2, 1, 0.5, 1), 3: (2, 0, 0.0, 2)}
