-- The last check of every post's employer link.
-- uses: current_pages
SELECT id AS post_id, status, nullif(meta.footnotes, '') AS footnote, fetched_at, response_code, final_url, fetch_error
FROM posts LEFT JOIN current_pages ON url = nullif(meta.footnotes, '')
