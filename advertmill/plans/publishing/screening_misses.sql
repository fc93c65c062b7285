-- Listings that state qualifications on the board but fail the screening, with the cause.
-- uses: qualified_listings
SELECT id, site, job_url_direct,
       CASE WHEN job_url_direct IS NULL THEN 'no_link'
            WHEN url IS NULL THEN 'not_fetched'
            WHEN response_code IS NULL THEN 'fetch_failed'
            WHEN response_code BETWEEN 400 AND 599 THEN 'http_error'
            WHEN EXISTS (FROM screening_keywords WHERE contains(lower(html), keyword)) THEN 'hidden_in_markup'
            ELSE 'no_keyword' END AS reason
FROM current_listings LEFT JOIN current_pages ON url = job_url_direct
WHERE EXISTS (FROM screening_keywords WHERE contains(lower(description), keyword))
  AND id NOT IN (SELECT id FROM qualified_listings)
