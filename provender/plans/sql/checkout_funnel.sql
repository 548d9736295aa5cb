-- Cumulative checkout steps per human visit, by presence of events.
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM web_visits ORDER BY visit_id),
h AS (
    SELECT * FROM v
    WHERE NOT coalesce(contains(lower(user_agent), 'bot') OR starts_with(lower(user_agent), 'python-requests'), false)
      AND NOT coalesce(ip = '100.64.17.9', false)
),
e AS (SELECT DISTINCT ON (event_id) * FROM web_events WHERE visit_id IS NOT NULL ORDER BY event_id),
f AS (
    SELECT visit_id, arg_min(name, (occurred_at, event_id)) = '$view' AS landed,
        bool_or(name = 'viewed_product') AS p, bool_or(name = 'added_to_cart') AS c,
        bool_or(name = 'started_checkout') AS k, bool_or(name = 'entered_payment') AS y,
        bool_or(name = 'completed_order') AS o
    FROM e GROUP BY visit_id
)
SELECT h.visit_id, CAST(timezone('UTC', h.started_at) AS DATE) AS visit_date, f.landed AS s1_landed, f.landed AND f.p AS s2_product,
    f.landed AND f.p AND f.c AS s3_cart, f.landed AND f.p AND f.c AND f.k AS s4_checkout,
    f.landed AND f.p AND f.c AND f.k AND f.y AS s5_payment,
    f.landed AND f.p AND f.c AND f.k AND f.y AND f.o AS s6_order
FROM h LEFT JOIN f USING (visit_id)
