"""The wide order fact: net revenue less the costs of serving the order.

Product cost follows the units that were really sent, at the SKU versions in force when the
order was placed.  Postage comes from the shipment table; support, coolant, packaging and
warehouse labour from the monthly cost sheet; inbound freight from the bills of the loads that
brought the lots.  Drop-ship fees are in no table: they are a rate given by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CostRates:
    """Costs that no table holds."""

    payment_fee_rate: float = 0.0274  # share of the charged amount kept by the processor
    dropship_per_order: float = 0.0
    dropship_sites: tuple[int, ...] = ()


COSTS = ("product_cost", "shipping_cost", "packaging_cost", "payment_cost", "coolant_cost", "support_cost", "labour_cost",
         "dropship_cost", "inbound_cost")
PROFIT_COLUMNS = ("order_id", "customer_id", "site_id", "order_type", "created_at", "net_product", "net_revenue", *COSTS,
                  "product_profit", "gross_profit")


def order_profit(waterfall: DataFrame, sent: DataFrame, service: DataFrame, labour: DataFrame, freight: DataFrame,
                 postage: DataFrame, charges: DataFrame, rates: CostRates = CostRates()) -> DataFrame:
    """One row per order with all its costs; a missing cost counts as 0.

    ``waterfall`` carries customer_id, site_id, order_type, created_at and charge_id of the
    staged orders; ``sent`` are the units sent (quantity, unit_cost); ``service`` is
    order_service_costs, ``labour`` labor_cost_per_order and ``freight`` inbound_freight_cost;
    ``postage`` is shipment_performance; ``charges`` has one row per charge (charge_id,
    amount).  Bulk orders without any unit are left out: they are shells for invoices.
    """
    items = sent.groupBy("order_id").agg(F.sum(F.expr("quantity * unit_cost")).alias("_product"), F.count("*").alias("_rows"))
    parcels = postage.groupBy("order_id").agg(F.sum("postage").alias("_postage"))
    o = waterfall.join(items, "order_id", "left").join(parcels, "order_id", "left") \
        .join(charges.select("charge_id", F.col("amount").alias("_charged")), "charge_id", "left") \
        .join(service.select("order_id", "support_cost", "coolant_cost", "packaging_cost"), "order_id", "left") \
        .join(labour.select("order_id", "labor_cost"), "order_id", "left") \
        .join(freight.select("order_id", "inbound_cost"), "order_id", "left") \
        .filter("not (order_type <=> 'BULK' and _rows is null)")
    sites = ", ".join(map(str, rates.dropship_sites)) or "null"
    values = ("_product", "_postage", "packaging_cost", f"_charged * {rates.payment_fee_rate}D", "coolant_cost", "support_cost",
              "labor_cost", f"if(site_id in ({sites}), {rates.dropship_per_order}D, 0)", "inbound_cost")
    o = o.selectExpr("order_id", "customer_id", "site_id", "order_type", "created_at", "net_product", "net_revenue",
                     *(f"cast(round(coalesce({value}, 0), 2) as decimal(18,2)) as {name}" for name, value in zip(COSTS, values, strict=True)))
    return o.selectExpr("*", "cast(net_product - product_cost as decimal(18,2)) as product_profit",
                        f"cast(net_revenue - ({' + '.join(COSTS)}) as decimal(18,2)) as gross_profit").select(*PROFIT_COLUMNS)
