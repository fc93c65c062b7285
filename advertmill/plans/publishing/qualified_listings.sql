-- The current listings whose employer page, as last fetched, states qualifications.
-- uses: current_listings, current_pages, keyword_flags
SELECT id, title, company, location, description, job_url_direct
FROM current_listings
JOIN current_pages p ON p.url = job_url_direct
JOIN keyword_flags USING (fetch_id)
WHERE qualifications = 1
