-- The formatting request of each qualified listing.
-- uses: qualified_listings, current_job_html
SELECT id, concat('Title: ', title, chr(10), 'Location: ', location, chr(10), 'Description: ', description) AS request,
       (length(request) + 3) // 4 AS est_tokens, est_tokens > 8000 AS over_limit,
       coalesce(job_html, '') = '' AS pending
FROM qualified_listings LEFT JOIN current_job_html USING (id)
