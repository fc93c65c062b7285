-- Visitors by their first arm and by the number of arms that fresh draws would show them.
-- uses: proposed_arms
WITH views AS (
    SELECT visitor_id, proposed_group,
           first(proposed_group) OVER (PARTITION BY visitor_id ORDER BY ts, visit_id) AS first_group,
           (count(DISTINCT proposed_group) OVER (PARTITION BY visitor_id))::INT AS n_arms_seen
    FROM proposed_arms WHERE visitor_id IS NOT NULL
)
SELECT first_group, n_arms_seen, count(DISTINCT visitor_id) AS n_visitors, count(*) AS n_views,
       count(*) FILTER (proposed_group <> first_group) AS n_switched_views
FROM views GROUP BY ALL
