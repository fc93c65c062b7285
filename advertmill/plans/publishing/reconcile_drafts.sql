-- What became of each listing that was sent to the site.
WITH receipts AS (
    SELECT DISTINCT * FROM draft_receipts
), attempts AS (
    SELECT listing_id, count(*) AS n_attempts, last(response_code ORDER BY sent_at, receipt_id) AS last_code,
           count(*) FILTER (response_code = 201) AS n_made,
           min(post_id) FILTER (response_code = 201 AND post_id IN (SELECT id FROM posts)) AS created
    FROM receipts GROUP BY listing_id
), lost AS (
    SELECT listing_id, min(p.id) AS found
    FROM receipts r JOIN listings l ON l.id = listing_id
    JOIN posts p ON meta.footnotes = job_url_direct AND date_gmt BETWEEN sent_at AND sent_at + INTERVAL 60 SECONDS
    WHERE job_url_direct <> '' AND NOT EXISTS (FROM receipts c WHERE c.post_id = p.id AND c.response_code = 201)
    GROUP BY listing_id
)
SELECT listing_id, n_attempts, last_code,
       CASE WHEN created IS NOT NULL THEN 'created' WHEN found IS NOT NULL THEN 'found'
            WHEN n_attempts < 5 AND n_made = 0
                 AND (last_code IS NULL OR last_code = 429 OR last_code BETWEEN 500 AND 599) THEN 'retry'
            ELSE 'review' END AS state,
       coalesce(created, found) AS post_id
FROM attempts LEFT JOIN lost USING (listing_id)
