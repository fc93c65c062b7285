-- The posts that repeat another's link and title.
SELECT id AS post_id, status, meta.footnotes AS footnote,
       first(id) OVER (copies ORDER BY status <> 'publish', id) AS keep_post_id, count(*) OVER copies AS n_copies
FROM posts
WHERE status IN ('publish', 'draft') AND regexp_matches(meta.footnotes, '^https?://')
WINDOW copies AS (PARTITION BY meta.footnotes, title.rendered)
QUALIFY id <> keep_post_id
