-- The milestones of each post.
-- uses: proposed_arms
WITH milestones AS (
    SELECT p.id AS post_id,
           (SELECT min(scraped_at) FROM listings WHERE job_url_direct = footnote) AS first_scraped_at,
           date_gmt AS posted_at,
           (SELECT min(ts) FROM proposed_arms WHERE page = link) AS first_view_at,
           (SELECT count(*) FROM proposed_arms WHERE page = link) AS n_views,
           (SELECT min(fetched_at) FROM page_snapshots
            WHERE url = footnote AND fetched_at >= date_gmt AND response_code <> 200) AS first_dead_at,
           (SELECT max(sent_at) FROM update_receipts r WHERE r.post_id = p.id AND response_code = 200) AS closed_at
    FROM (SELECT *, nullif(meta.footnotes, '') AS footnote FROM posts) p
)
SELECT *, CASE WHEN closed_at >= first_dead_at THEN date_sub('hour', first_dead_at, closed_at) END AS hours_dead
FROM milestones
