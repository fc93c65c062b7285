-- The private posts whose link works again.
-- uses: current_pages, soft404_probabilities
SELECT id AS post_id, c.url AS footnote, modified_gmt AS private_since, c.fetched_at AS live_at,
       (SELECT last(f.response_code ORDER BY f.fetched_at, f.fetch_id) FROM page_snapshots f
        WHERE f.url = c.url AND f.fetched_at <= modified_gmt) AS code_when_closed
FROM posts JOIN current_pages c ON c.url = meta.footnotes JOIN soft404_probabilities USING (fetch_id)
WHERE status = 'private' AND c.url <> '' AND c.fetched_at > modified_gmt AND c.response_code = 200
  AND prob_soft_404 <= 0.5
