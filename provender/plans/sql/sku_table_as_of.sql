-- SKU rows in force at 2023-06-30 12:00 UTC.
SELECT sku_id, version_key, category, price_cents, cost_cents, valid_from, valid_to
FROM sku_versions
WHERE valid_from <= TIMESTAMPTZ '2023-06-30 12:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2023-06-30 12:00:00+00' < valid_to)
