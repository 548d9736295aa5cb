-- Archive and live feeds stitched at 2023-07-03, landing pages repaired, URL parts by pattern.
WITH v AS (
    SELECT * FROM web_visits
    WHERE (feed = 'archive' AND started_at < TIMESTAMPTZ '2023-07-03 00:00:00+00')
       OR (feed = 'live' AND started_at >= TIMESTAMPTZ '2023-07-03 00:00:00+00')
),
r AS (
    SELECT *,
        CASE WHEN lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1)) = 'shop.example.com'
                  AND regexp_matches(lower(referrer), '[?&]utm_[^=&]*=')
                  AND NOT coalesce(regexp_matches(lower(landing_page), '[?&]utm_[^=&]*='), false)
             THEN referrer ELSE landing_page END AS landing_url
    FROM v
),
p AS (
    SELECT *, regexp_extract(landing_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS landing_path,
        regexp_extract(landing_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1) AS landing_host,
        regexp_extract(landing_url, '^[^?#]*\?([^#]*)', 1) AS q
    FROM r
),
k AS (
    SELECT *,
        CASE WHEN regexp_matches(q, '(^|&)gclid=') THEN regexp_extract(q, '(^|&)gclid=([^&]*)', 2) END AS gclid,
        CASE WHEN regexp_matches(q, '(^|&)utm_source=') THEN regexp_extract(q, '(^|&)utm_source=([^&]*)', 2) END AS q_source,
        CASE WHEN regexp_matches(q, '(^|&)utm_medium=') THEN regexp_extract(q, '(^|&)utm_medium=([^&]*)', 2) END AS q_medium,
        CASE WHEN regexp_matches(q, '(^|&)utm_campaign=') THEN regexp_extract(q, '(^|&)utm_campaign=([^&]*)', 2) END
            AS q_campaign
    FROM p
    WHERE landing_url IS NOT NULL AND landing_url <> ''
      AND NOT regexp_matches(lower(coalesce(landing_path, '')), '\.js$|\.css$|\.ico$|\.png$|wp-login|\.php')
)
SELECT visit_id, visitor_token, customer_id, ip, landing_url, landing_host, landing_path, gclid, referrer,
    nullif(lower(regexp_replace(coalesce(utm_source, q_source), '^\s+|\s+$', '', 'g')), '') AS utm_source,
    nullif(lower(regexp_replace(coalesce(utm_medium, q_medium), '^\s+|\s+$', '', 'g')), '') AS utm_medium,
    nullif(lower(regexp_replace(coalesce(utm_campaign, q_campaign), '^\s+|\s+$', '', 'g')), '') AS utm_campaign,
    nullif(upper(regexp_replace(device_type, '^\s+|\s+$', '', 'g')), '') AS device_type, started_at
FROM k
