-- Gaps, overlaps and doubly open versions in the SKU and box histories.
WITH h AS (
    SELECT 'sku_versions' AS table_name, sku_id AS entity_id, version_key, valid_from, valid_to FROM sku_versions
    UNION ALL
    SELECT 'box_versions', box_id, version_key, valid_from, valid_to FROM box_versions
),
n AS (
    SELECT *, lead(valid_from) OVER w AS next_from, lead(version_key) OVER w AS next_version_key
    FROM h WINDOW w AS (PARTITION BY table_name, entity_id ORDER BY valid_from, version_key)
)
SELECT table_name, entity_id, version_key, next_version_key,
    CASE WHEN valid_to IS NULL OR valid_to > next_from THEN 'overlap' ELSE 'gap' END AS issue
FROM n WHERE next_from IS NOT NULL AND (valid_to IS NULL OR valid_to <> next_from)
UNION ALL
SELECT table_name, entity_id, NULL, NULL, 'two_open' FROM h WHERE valid_to IS NULL
GROUP BY table_name, entity_id HAVING count(*) > 1
