-- The published posts whose validity has run out, and their views since.
-- uses: proposed_arms
SELECT id AS post_id, valid_through, (DATE '2026-02-16' - valid_through)::INT AS days_over,
       count(visit_id) AS n_views_after
FROM (SELECT *, date_gmt::DATE + 60 AS valid_through FROM posts WHERE status = 'publish')
LEFT JOIN proposed_arms ON page = link AND ts::DATE > valid_through
WHERE valid_through < DATE '2026-02-16'
GROUP BY ALL
