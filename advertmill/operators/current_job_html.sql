-- The formatting model's last reply for each listing.
SELECT listing_id AS id, reply AS job_html FROM format_replies
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY reply_id DESC) = 1
