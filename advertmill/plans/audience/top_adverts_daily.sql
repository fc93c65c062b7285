-- Each day's ten most-read posts.
-- uses: proposed_arms
WITH daily AS (
    SELECT ts::DATE AS view_date, id, count(DISTINCT visitor_id) AS n_visitors, count(*) AS n_views
    FROM proposed_arms JOIN posts ON link = page GROUP BY ALL
)
SELECT view_date,
       (row_number() OVER (PARTITION BY view_date ORDER BY n_visitors DESC, n_views DESC, id))::INT AS day_rank,
       id AS post_id, n_visitors, n_views
FROM daily QUALIFY day_rank <= 10
