-- All posts, with the take-downs that the site has confirmed.
SELECT id AS post_id, if(count(sent_at) > 0, 'private', p.status) AS status,
       coalesce(max(sent_at), p.modified_gmt) AS modified_gmt, count(sent_at) > 0 AS updated
FROM posts p LEFT JOIN update_receipts r ON r.post_id = id AND response_code = 200 AND sent_at > p.modified_gmt
GROUP BY id, p.status, p.modified_gmt
