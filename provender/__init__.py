"""provender: Spark-native analytics for an online food shop with one-off and subscription orders.

The package turns the shop's replicated application, payment and tracker tables into
staged tables, slowly changing history and the analyses a retail team runs on them:
revenue waterfalls, order and customer facts, clickstream funnels and sessions,
inventory snapshots and data-quality gates.

Layout:

* ``functions``  - Column expressions (text cleaning, money, dates, URLs, JSON).
* ``operators``  - reusable DataFrame -> DataFrame operators (latest row per key,
  point-in-time joins, SCD2 maintenance, interval expansion, sessions, checks).
* ``sources``    - raw table readers with declared schemas, staging and writers.
* ``plans``      - the analyses, built from the operators as one Catalyst plan each.
* ``streaming``  - Structured Streaming jobs that keep tables current.
* ``jobs``       - one entry point per analysis taking ``(spark, root)``.
"""

__version__ = "0.1.0"
