"""Order and revenue jobs: read the raw tables below ``root`` and return one result each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from provender.plans import calendar
from provender.plans import catalog as pcat
from provender.plans import costs
from provender.plans import orders as po
from provender.plans import profit as pp
from provender.plans import revenue as rv
from provender.plans import warehouse as pw
from provender.operators import quality as q
from provender.session import fresh_path, materialize, use_utc
from provender.sources import staging as st
from provender.sources.raw import RawTables
from provender.sources.writers import write_table


class OrderFacts:
    """The staged order tables and the revenue building blocks of one folder.

    Each piece is built once per instance and shared, so a job that needs the same
    intermediate twice (priced lines for the waterfall and for the SKU rows) analyses
    and plans it once.
    """

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.raw = RawTables(spark, root)
        self._memo: dict = {}

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @property
    def orders(self) -> DataFrame:
        return self._once("orders", lambda: st.stage_shop_orders(self.raw.shop_orders))

    @property
    def lines(self) -> DataFrame:
        return self._once("lines", lambda: st.stage_order_lines(self.raw.order_lines))

    @property
    def credits(self) -> DataFrame:
        return self._once("credits", lambda: st.stage_order_credits(self.raw.order_credits))

    @property
    def payments(self) -> DataFrame:
        return self._once("payments", lambda: st.stage_payment_entries(self.raw.payment_ledger))

    def priced_lines(self) -> DataFrame:
        """Priced lines, carrying the line's ``created_at`` for point-in-time joins."""
        return self._once("priced", lambda: rv.order_line_pricing(
            self.lines, self.credits, self.raw.offer_components, self.raw.sku_versions, keep=("created_at",)))

    def refunds(self) -> DataFrame:
        return self._once("refunds", lambda: rv.net_refunds(self.payments))

    def waterfall(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return self._once(("waterfall", keep), lambda: rv.revenue_waterfall(
            self.orders, self.priced_lines(), self.credits, self.refunds(), keep=keep))

    def sku_details(self, sku_cols: tuple[str, ...] = ()) -> DataFrame:
        return self._once(("details", sku_cols), lambda: rv.order_sku_details(
            self.priced_lines(), self.raw.offer_components, self.raw.sku_versions,
            sku_cols=sku_cols))

    def fulfilled(self) -> DataFrame:
        """Packed units with their lots in place of the ordered ones."""
        return self._once("fulfilled", lambda: pw.fulfilled_lines(
            self.sku_details(), self.orders, self.raw.pick_scans, pcat.sku_dimension(self.raw.sku_versions)))


def publish_staged(spark: SparkSession, name: str, table: DataFrame, key: str) -> DataFrame:
    """Check the key (not NULL, unique), write the staged table below the shared folder
    and return it read back; a broken key stops the job before anything is written."""
    failures = q.check_not_null(table, name, key).unionByName(q.check_unique(table, name, key))
    if failures.limit(1).count() > 0:
        raise ValueError(f"{name}: {key} is NULL or repeated; the staged table is not written")
    path = fresh_path(spark, name)
    write_table(table, path)
    return spark.read.parquet(path)


def stage_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders from the change rows (declared schema), keyed check, written."""
    return publish_staged(spark, "stage_shop_orders", OrderFacts(spark, root).orders, "order_id")


def stage_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return publish_staged(spark, "stage_order_lines", OrderFacts(spark, root).lines, "line_id")


def stage_order_credits(spark: SparkSession, root: str) -> DataFrame:
    """Staged credits, written with their out-of-range percents stored beside them."""
    credits = OrderFacts(spark, root).credits
    write_table(st.percent_failures(credits), fresh_path(spark, "stage_order_credits_percent_failures"))
    return publish_staged(spark, "stage_order_credits", credits, "credit_id")


def stage_payment_entries(spark: SparkSession, root: str) -> DataFrame:
    return publish_staged(spark, "stage_payment_entries", OrderFacts(spark, root).payments, "entry_id")


def staged_order_facts(spark: SparkSession, root: str) -> OrderFacts:
    """Order facts whose four staged tables are written first and read back, so later
    steps start from the stored staging rather than from the raw change rows."""
    f = OrderFacts(spark, root)
    f._memo["orders"] = publish_staged(spark, "stage_shop_orders", f.orders, "order_id")
    f._memo["lines"] = publish_staged(spark, "stage_order_lines", f.lines, "line_id")
    f._memo["credits"] = publish_staged(spark, "stage_order_credits", f.credits, "credit_id")
    f._memo["payments"] = publish_staged(spark, "stage_payment_entries", f.payments, "entry_id")
    return f


def net_refunds(spark: SparkSession, root: str) -> DataFrame:
    return OrderFacts(spark, root).refunds()


def order_line_pricing(spark: SparkSession, root: str) -> DataFrame:
    return OrderFacts(spark, root).priced_lines().drop("loyalty_discount", "created_at")


def discount_ledger(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return rv.discount_ledger(f.priced_lines(), f.credits)


def revenue_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """The per-order revenue waterfall as one lazy plan over the raw tables."""
    return OrderFacts(spark, root).waterfall()


def build_revenue_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored pipeline: stage orders, lines, credits and payments first (each
    key-checked and written), then compute the waterfall from the stored staging and
    write it.  Returns the written tables read back, by name."""
    f = staged_order_facts(spark, root)
    path = fresh_path(spark, "revenue_waterfall")
    write_table(f.waterfall(), path)
    return {"stage_shop_orders": f.orders, "stage_order_lines": f.lines, "stage_order_credits": f.credits,
            "stage_payment_entries": f.payments, "revenue_waterfall": spark.read.parquet(path)}


def stored_revenue_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """The waterfall table as the stored pipeline writes it."""
    return build_revenue_tables(spark, root)["revenue_waterfall"]


def order_sku_details(spark: SparkSession, root: str) -> DataFrame:
    return OrderFacts(spark, root).sku_details().select(*rv.ORDER_SKU_COLUMNS)


def basket_mix(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return rv.basket_mix(f.sku_details(sku_cols=("category",)), f.orders)


# --------------------------------------------------------------------------- order facts

GRID_START = dt.date(2022, 1, 1)
GRID_END = dt.date(2024, 12, 31)


def order_flags(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return po.order_flags(f.orders, f.raw.memberships, f.raw.shipments)


def order_ranks(spark: SparkSession, root: str) -> DataFrame:
    return po.order_ranks(OrderFacts(spark, root).orders)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return po.order_status_history(OrderFacts(spark, root).raw.shop_orders)


def daily_orders_grid(spark: SparkSession, root: str) -> DataFrame:
    return po.daily_orders_grid(OrderFacts(spark, root).orders, GRID_START, GRID_END)


def payments_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return po.payments_reconciliation(f.orders, f.payments)


def partner_extract_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the partner's extract of the staged orders and return it."""
    path = fresh_path(spark, "partner_extract_orders")
    write_table(po.partner_extract(OrderFacts(spark, root).orders), path)
    return spark.read.parquet(path)


def margin_drivers(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return po.margin_drivers(f.waterfall(), f.orders, f.raw.shipments)


def shipment_performance(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return po.shipment_performance(f.raw.shipments, f.raw.shop_orders)


def daily_product_sales(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return po.daily_product_sales(f.sku_details(), f.orders)


def promotion_sales(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return po.promotion_sales(f.sku_details(), f.lines, f.orders)


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return po.category_affinity(f.sku_details(sku_cols=("category",)), f.orders)


def order_reschedules(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return po.order_reschedules(st.parse_event_properties(st.unique_events(f.raw.web_events)))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return po.approx_order_value_quantiles(f.orders, f.lines)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The calendar up to 370 days after the latest order."""
    use_utc(spark)
    return calendar.date_dimension(RawTables(spark, root).shop_orders, "created_at")


def order_profit(spark: SparkSession, root: str) -> DataFrame:
    """The wide order fact with every cost the tables hold.

    The units sent are stored first: product cost and freight both start from them.
    """
    f = OrderFacts(spark, root)
    w = f.waterfall(keep=("customer_id", "site_id", "order_type", "created_at")) \
        .join(f.orders.select("order_id", "charge_id"), "order_id")
    fulfilled = materialize(f.fulfilled(), "fulfilled_lines")
    return pp.order_profit(
        w, pw.sent_units(fulfilled), costs.order_service_costs(f.raw.monthly_costs, f.orders, f.raw.shipments),
        pw.labor_cost_per_order(f.raw.monthly_costs, f.raw.shipments, f.raw.pick_scans),
        pw.inbound_freight_cost(f.raw.monthly_costs, fulfilled),
        po.shipment_performance(f.raw.shipments, f.raw.shop_orders), rv.first_charge_per_id(f.payments))


def support_cost_per_order(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return costs.support_cost_per_order(raw.monthly_costs, raw.shipments)


def coolant_cost_per_order(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return costs.coolant_cost_per_order(f.raw.monthly_costs, f.orders, f.raw.shipments)


def packaging_cost_per_order(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return costs.packaging_cost_per_order(raw.monthly_costs, raw.shipments)


def monthly_costs_by_site(spark: SparkSession, root: str) -> DataFrame:
    return costs.monthly_costs_by_site(RawTables(spark, root).monthly_costs)
