-- Marketing channel per staged visit by ordered rules over campaign tags and referrer.
WITH s AS (
    SELECT *, lower(utm_medium) AS m,
        lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1)) AS rh
    FROM __stage_visits__
),
c AS (
    SELECT visit_id,
        CASE WHEN coalesce(gclid IS NOT NULL OR m IN ('cpc', 'ppc', 'paid_search'), false) THEN 'SEM'
             WHEN coalesce(m = 'paid_social', false) THEN 'PAID_SOCIAL'
             WHEN coalesce(m = 'social' OR contains(rh, 'social.'), false) THEN 'SOCIAL'
             WHEN coalesce(m = 'email', false) THEN 'EMAIL'
             WHEN coalesce(m = 'affiliate', false) THEN 'AFFILIATE'
             WHEN coalesce(contains(rh, 'search.'), false) THEN 'SEO'
             WHEN coalesce(referrer <> '' AND rh <> 'shop.example.com', false) THEN 'REFERRAL'
             ELSE 'DIRECT' END AS channel
    FROM s
)
SELECT visit_id, channel, channel IN ('SEM', 'PAID_SOCIAL', 'AFFILIATE') AS is_paid,
    channel IN ('PAID_SOCIAL', 'SOCIAL') AS is_social
FROM c
