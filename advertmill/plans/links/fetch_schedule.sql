-- The links that are due for a fetch, numbered per host.
-- uses: current_listings, current_pages
WITH links AS (
    SELECT job_url_direct AS url FROM current_listings
    UNION SELECT meta.footnotes FROM posts WHERE status = 'publish'
)
SELECT url, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, fetched_at AS last_fetched_at,
       row_number() OVER (PARTITION BY host ORDER BY fetched_at NULLS FIRST, url) AS slot
FROM links LEFT JOIN current_pages USING (url)
WHERE regexp_matches(url, '^https?://') AND (response_code IS NULL OR fetched_at < TIMESTAMP '2026-02-15 10:30:00')
