-- Order lines exploded into SKUs with revenue allocation.
SELECT line_id, order_id, offer_id, sku_id, sku_version_key, sku_quantity, single_sku, share, allocated_gross,
    allocated_net, unit_cost
FROM __sku_rows__
