-- The exported rows: each search's capped matches that qualify. CSV turns empty text into null.
-- uses: capped_search_results, qualified_listings, current_job_html, job_posting_jsonld
SELECT search_id, id, export_name, nullif(q.title, '') AS title, nullif(q.company, '') AS company,
       nullif(q.location, '') AS location, nullif(q.description, '') AS description,
       nullif(q.job_url_direct, '') AS job_url_direct, html AS original_html,
       nullif(r.job_html, '') AS job_html, google_ad_scripts, coalesce(r.job_html <> '', false) AS queued
FROM capped_search_results
JOIN search_requests USING (search_id)
JOIN qualified_listings q USING (id)
JOIN job_posting_jsonld USING (id)
JOIN current_pages ON url = q.job_url_direct
LEFT JOIN current_job_html r USING (id)
