-- Daily visits, engaged visits, bounces and visitors per channel over staged visits.
SELECT CAST(timezone('UTC', s.started_at) AS DATE) AS day, c.channel, count(*) AS visits,
    count(*) FILTER (WHERE coalesce(f.engaged, false)) AS engaged,
    count(*) - count(*) FILTER (WHERE coalesce(f.engaged, false)) AS bounces,
    count(DISTINCT s.visitor_token) AS visitors
FROM __stage_visits__ s LEFT JOIN __classify_channels__ c USING (visit_id) LEFT JOIN __visit_flags__ f USING (visit_id)
GROUP BY ALL
