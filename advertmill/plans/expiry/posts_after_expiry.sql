-- All posts, with the invalid published ones made private.
-- uses: expiry_sweep
SELECT id AS post_id, coalesce(new_status, p.status) AS status, p.status AS previous_status, link, date_gmt,
       modified_gmt, meta.footnotes AS footnotes
FROM posts p LEFT JOIN expiry_sweep s ON s.post_id = id
