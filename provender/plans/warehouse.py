"""What the warehouse sent, and what its work and the way there cost.

Scans of packed items replace the ordered units of an order, so costs and recalls follow the
lot that was really sent.  Monthly labour cost is shared over sites and tasks by hours worked,
and freight bills over the lots of a load by weight; both end as a rate that orders pick up by
an equality join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.text import clean_code
from provender.operators.keys import attach_single_row
from provender.plans.costs import carry_forward, cost_rows, ship_months
from provender.plans.revenue import sku_version_at

# Work that is charged by parcel; all other work is charged by packed item.
TASKS = {"PICKING": False, "PACKING": True, "BOX MAKING": True, "OTHER": False}
FULFILLED_COLUMNS = ("order_id", "line_id", "sku_id", "lot_id", "is_packed", "quantity", "unit_cost", "unit_weight_lbs")


def fulfilled_lines(details: DataFrame, staged_orders: DataFrame, scans: DataFrame, dimension: DataFrame) -> DataFrame:
    """Packed units with their lots in place of the ordered units of completed orders.

    ``details`` are the SKU rows of the order lines, ``dimension`` is the SKU dimension.
    Within an order and SKU the k-th packed unit (by time of its scan) fills the k-th ordered
    unit (by line).  Ordered units that no scan fills stay, with ``is_packed`` false; packed
    units beyond those ordered have no ``line_id``.  Units are never listed one by one: a
    line's units are a range of numbers, which the numbers of the packed units fall into.
    """
    orders = staged_orders.select("order_id", "created_at", "completed_at", "order_type")
    ordered = details.filter("sku_id is not null").groupBy("order_id", "sku_id", "line_id") \
        .agg(F.sum("sku_quantity").alias("units")).filter("units > 0") \
        .join(orders.select("order_id"), "order_id", "left_semi") \
        .withColumn("last", F.expr("sum(units) over (partition by order_id, sku_id order by line_id)"))
    completed = orders.filter("completed_at is not null and order_type != 'GIFT_CARD'")
    packed = scans.filter(clean_code("action") == "PACKED_ITEM").join(completed, "order_id", "left_semi").selectExpr(
        "order_id", "sku_id", "lot_id", "row_number() over (partition by order_id, sku_id order by scanned_at, scan_id) as number")

    filled = packed.alias("p").join(
        ordered.alias("o"), F.expr("p.order_id = o.order_id and p.sku_id = o.sku_id and number > last - units and number <= last"), "left") \
        .groupBy("p.order_id", "line_id", "p.sku_id", "lot_id").agg(F.count("*").alias("quantity")).withColumn("is_packed", F.lit(True))
    sent = packed.groupBy("order_id", "sku_id").agg(F.count("*").alias("sent"))
    missing = ordered.join(sent, ["order_id", "sku_id"], "left").selectExpr(
        "order_id", "line_id", "sku_id", "cast(null as bigint) as lot_id",
        "least(units, last - coalesce(sent, 0)) as quantity", "false as is_packed").filter("quantity > 0")
    rows = filled.unionByName(missing).join(orders.select("order_id", "created_at"), "order_id")
    return sku_version_at(rows, dimension, "created_at", ["unit_cost", F.col("weight_lbs").alias("unit_weight_lbs")]) \
        .select(*FULFILLED_COLUMNS)


def sent_units(fulfilled: DataFrame) -> DataFrame:
    """The rows of ``fulfilled`` that left the warehouse: the packed ones, or all of an order that nobody scanned."""
    scanned = fulfilled.filter("is_packed").select("order_id").distinct().withColumn("scanned", F.lit(True))
    return fulfilled.join(scanned, "order_id", "left").filter("is_packed or scanned is null").drop("scanned")


def pick_pack_durations(scans: DataFrame, sku_versions: DataFrame, insert_lbs: float = 0.05) -> DataFrame:
    """Each worker's time on an order, by action and day: first and last scan, counts and seconds.

    Paper inserts, SKUs without a category that weigh ``insert_lbs`` at most, are left out.
    """
    inserts = sku_versions.filter(F.col("valid_to").isNull() & clean_code("category").isNull() & (F.col("weight_lbs") <= insert_lbs))
    return scans.join(inserts.select("sku_id"), "sku_id", "left_anti") \
        .groupBy("worker_id", "order_id", clean_code("action").alias("action"), F.to_date("scanned_at").alias("day")).agg(
        F.min("scanned_at").alias("started_at"), F.max("scanned_at").alias("ended_at"), F.count("*").alias("items"),
        F.count_distinct("sku_id").alias("skus")) \
        .withColumn("seconds", F.expr("unix_seconds(ended_at) - unix_seconds(started_at)"))


def scan_weights(scans: DataFrame) -> DataFrame:
    """Packed items with the weight read when they were picked, else the one logged at packing.

    The k-th packed unit of an order, SKU and lot belongs to its k-th picked one; picks that were
    taken out of the box again don't count, the latest going first.
    """
    numbered = scans.withColumn("action", clean_code("action")).selectExpr(
        "*", "row_number() over (partition by order_id, sku_id, lot_id, action order by scanned_at, scan_id) as number",
        "count_if(action = 'ADD_TO_BOX') over (partition by order_id, sku_id, lot_id)"
        " - count_if(action = 'REMOVED_FROM_BOX') over (partition by order_id, sku_id, lot_id) as kept")
    picked = numbered.filter("action = 'ADD_TO_BOX' and number <= kept").select(
        "order_id", "sku_id", "lot_id", "number", F.col("weight_lbs").alias("picked_lbs"))
    packed = numbered.filter("action = 'PACKED_ITEM'")
    same = [packed[c].eqNullSafe(picked[c]) for c in ("order_id", "sku_id", "lot_id", "number")]
    return packed.join(picked, same, "left").select(
        packed["scan_id"], packed["order_id"], packed["sku_id"], packed["lot_id"], packed["scanned_at"],
        F.coalesce("picked_lbs", packed["weight_lbs"]).alias("weight_lbs"), F.col("picked_lbs").isNotNull().alias("read_at_picking"))


def work_hours(sheet: DataFrame) -> DataFrame:
    """Hours by month, site and task; the sheet names site and task in one free text such as 'FC 2, Packing late shift'."""
    named = " ".join(f"when upper(task) like '%{task}%' then '{task}'" for task in TASKS if task != "OTHER")
    return sheet.filter(clean_code("cost_type") == "HOURS").selectExpr(
        "cost_month as month", "cast(regexp_extract(task, '([0-9]+)', 1) as bigint) as site_id",
        f"case {named} else 'OTHER' end as task", "hours").groupBy("site_id", "task", "month").agg(F.sum("hours").alias("hours"))


def labor_cost_per_order(sheet: DataFrame, shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Warehouse labour: the month's cost shared over sites and tasks by hours, charged per parcel or per packed item.

    One row per shipped order: ``order_id, site_id, month, parcels, items``, a cost for each
    task and ``labor_cost``.  Costs keep fractions of a cent, so the charges of a month add up
    to its cost.  A task that nothing can be charged to in a month leaves its share to the
    others.  Missing hours are those of the last month known; months whose cost was never
    entered take the last known rates.  Sites without hours cost nothing.
    """
    items = scans.filter(clean_code("action") == "PACKED_ITEM").groupBy("order_id").agg(F.count("*").alias("items"))
    parcels = shipments.groupBy("order_id").agg(F.count("*").alias("parcels"))
    orders = ship_months(shipments).join(parcels, "order_id").join(items, "order_id", "left").fillna(0, ["items"])

    tasks = ", ".join(f"struct('{task}' as task, {'parcels' if parcel else 'items'} as units)" for task, parcel in TASKS.items())
    grid = orders.groupBy("site_id", "month").agg(F.sum("parcels").alias("parcels"), F.sum("items").alias("items")) \
        .selectExpr("site_id", "month", f"inline(array({tasks}))").filter("units > 0")
    keys = ["site_id", "task"]
    shared = grid.join(carry_forward(grid, work_hours(sheet), keys, "hours"), [*keys, "month"]).filter("hours > 0") \
        .join(cost_rows(sheet, "LABOR"), "month") \
        .withColumn("rate", F.expr("double(amount) * hours / sum(hours) over (partition by month) / units"))
    rates = carry_forward(grid, shared, keys, "rate").groupBy("site_id", "month").agg(*(
        F.max(F.when(F.col("task") == task, F.col("rate"))).alias(task) for task in TASKS))
    costs = {f"{task.lower().replace(' ', '_')}_cost": f"cast(coalesce(`{task}` * {'parcels' if parcel else 'items'}, 0) as decimal(18,6))"
             for task, parcel in TASKS.items()}
    return orders.join(rates, ["site_id", "month"], "left").selectExpr(
        "order_id", "site_id", "month", "parcels", "items", *(f"{value} as {name}" for name, value in costs.items())) \
        .withColumn("labor_cost", F.expr(f"cast({' + '.join(costs)} as decimal(18,6))"))


def lot_freight(sheet: DataFrame) -> DataFrame:
    """Freight per pound of every lot: ``lot_id, weight_lbs, freight_per_lb``.

    A load's bills add up and are shared over its lots by weight.  A lot that came in several
    loads has the mean price of its pounds; loads without a bill don't count.  A missing weight
    is taken as the mean of the load, else of all lots.
    """
    kind = clean_code("cost_type")
    lots = sheet.filter((kind == "LOT") & F.col("lot_id").isNotNull())
    lots = attach_single_row(lots, lots.agg(F.avg("weight_lbs").alias("usual"))).selectExpr(
        "inbound_id", "lot_id", "coalesce(weight_lbs, avg(weight_lbs) over (partition by inbound_id), usual) as weight_lbs")
    bills = cost_rows(sheet, "FREIGHT", ["inbound_id"]).groupBy("inbound_id").agg(F.sum("amount").alias("amount"))
    return lots.withColumn("part", F.expr("weight_lbs / sum(weight_lbs) over (partition by inbound_id)")).join(bills, "inbound_id") \
        .groupBy("lot_id").agg(F.sum("weight_lbs").alias("weight_lbs"), F.sum(F.expr("part * double(amount)")).alias("cost")) \
        .selectExpr("lot_id", "weight_lbs", "try_divide(cost, weight_lbs) as freight_per_lb")


def inbound_freight_cost(sheet: DataFrame, fulfilled: DataFrame) -> DataFrame:
    """Freight of the lots in each order, by pounds sent.

    One row per order with packed units: ``order_id, pounds, unbilled_pounds`` (of lots that no
    freight bill covers, which add nothing) and ``inbound_cost``.
    """
    sent = fulfilled.filter("is_packed").join(lot_freight(sheet).select("lot_id", "freight_per_lb"), "lot_id", "left")
    pounds = "quantity * unit_weight_lbs"
    return sent.groupBy("order_id").agg(
        F.expr(f"coalesce(sum({pounds}), 0D) as pounds"),
        F.expr(f"coalesce(sum(if(freight_per_lb is null, {pounds}, 0)), 0D) as unbilled_pounds"),
        F.expr(f"cast(round(coalesce(sum({pounds} * freight_per_lb), 0), 2) as decimal(18,2)) as inbound_cost"))
