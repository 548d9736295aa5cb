"""Raw tables as replicated from the shop's application database, payment processor
and web tracker, read with declared schemas (no inference, so a drifted file fails
loudly instead of silently changing types)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "sku_versions": (
        "version_key string, sku_id bigint, vendor_id bigint, category string, sub_category string, "
        "sku_name string, weight_lbs double, price_cents bigint, cost_cents bigint, is_marketplace boolean, "
        "updated_at timestamp, valid_from timestamp, valid_to timestamp, replica_deleted boolean"
    ),
    "offer_components": (
        "offer_id bigint, sku_id bigint, quantity bigint, valid_from timestamp, valid_to timestamp"
    ),
    "members": (
        "customer_id bigint, token string, email string, phone string, customer_type string, "
        "postal_code string, referred_by_customer_id bigint, email_opt_in boolean, "
        "email_opt_in_at timestamp, created_at timestamp, updated_at timestamp"
    ),
    "memberships": (
        "subscription_id bigint, customer_id bigint, renew_period string, status string, "
        "created_at timestamp, cancelled_at timestamp, updated_at timestamp"
    ),
    "shop_orders": (
        "order_id bigint, customer_id bigint, subscription_id bigint, parent_order_id bigint, "
        "visit_id bigint, site_id bigint, charge_id string, order_type string, shipping_fee_cents bigint, "
        "expedited_fee_cents bigint, coolant_lbs double, postal_code string, other_brand boolean, "
        "created_at timestamp, paid_at timestamp, completed_at timestamp, cancelled_at timestamp, "
        "updated_at timestamp, deleted boolean"
    ),
    "order_lines": (
        "line_id bigint, order_id bigint, customer_id bigint, offer_id bigint, promotion_id bigint, "
        "promotion_source string, quantity bigint, list_price_cents bigint, paid_price_cents bigint, "
        "used_member_pricing boolean, product_name string, created_at timestamp, updated_at timestamp, "
        "deleted boolean"
    ),
    "order_credits": (
        "credit_id bigint, order_id bigint, line_id bigint, customer_id bigint, promotion_id bigint, "
        "promotion_source string, credit_type string, discount_cents bigint, discount_percent double, "
        "description string, created_at timestamp, deleted boolean"
    ),
    "payment_ledger": (
        "entry_id string, charge_id string, kind string, amount_cents bigint, created_epoch bigint, "
        "payload string"
    ),
    "shipments": (
        "shipment_id bigint, order_id bigint, site_id bigint, box_type_id bigint, "
        "scanned_box_type_id bigint, carrier string, postage_cents bigint, weight_lbs double, "
        "destination_tz string, shipped_at timestamp, estimated_delivery_at timestamp, "
        "delivered_at timestamp, lost_at timestamp"
    ),
    "web_visits": (
        "visit_id bigint, visit_token string, visitor_token string, customer_id bigint, ip string, "
        "landing_page string, referrer string, utm_source string, utm_medium string, utm_campaign string, "
        "device_type string, user_agent string, started_at timestamp, feed string"
    ),
    "web_events": (
        "event_id bigint, visit_id bigint, customer_id bigint, name string, occurred_at timestamp, "
        "received_at timestamp, properties string"
    ),
    "box_versions": (
        "version_key string, box_id bigint, sku_id bigint, site_id bigint, lot_id bigint, box_name string, "
        "quantity bigint, reserved bigint, quarantined bigint, pack_date date, best_by date, "
        "valid_from timestamp, valid_to timestamp, deleted boolean"
    ),
    "monthly_costs": (
        "cost_id bigint, cost_type string, cost_month date, site_id bigint, box_type_id bigint, task string, "
        "hours double, inbound_id bigint, lot_id bigint, weight_lbs double, amount_cents bigint"
    ),
    "pick_scans": (
        "scan_id bigint, order_id bigint, worker_id bigint, sku_id bigint, lot_id bigint, action string, "
        "weight_lbs double, scanned_at timestamp"
    ),
    "weekly_plan": (
        "week_start date, new_alc_orders bigint, new_member_orders bigint, existing_alc_orders bigint, "
        "existing_member_orders bigint, new_customer_revenue_cents bigint, existing_customer_revenue_cents bigint"
    ),
    "tag_definitions": (
        "tag_key string, purpose string, definition string, value_measure string, "
        "rules array<struct<measure: string, min_value: double, max_value: double>>"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class RawTables:
    """Lazy access to the raw tables of one folder: ``RawTables(spark, root).shop_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name not in self._tables:
                self._tables[name] = read_raw(self.spark, self.root, name)
            return self._tables[name]
        raise AttributeError(name)
