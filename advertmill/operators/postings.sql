-- The first receipt that confirms each post.
SELECT post_id, listing_id, sent_at AS posted_at
FROM draft_receipts WHERE response_code = 201 AND post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY sent_at, receipt_id) = 1
