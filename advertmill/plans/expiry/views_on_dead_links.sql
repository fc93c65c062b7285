-- Each post's views by the last known state of its link.
-- uses: proposed_arms
WITH views AS (
    SELECT id, nullif(meta.footnotes, '') AS footnote, ts FROM posts JOIN proposed_arms ON page = link
), answers AS (
    SELECT url, fetched_at, last(response_code ORDER BY fetch_id) AS code
    FROM page_snapshots WHERE response_code IS NOT NULL GROUP BY ALL
)
SELECT id AS post_id, count(*) AS n_views, count(*) FILTER (code = 200) AS n_live,
       count(*) FILTER (code <> 200) AS n_dead, count(*) - count(code) AS n_unknown
FROM views ASOF LEFT JOIN answers ON footnote = url AND ts >= fetched_at
GROUP BY id
