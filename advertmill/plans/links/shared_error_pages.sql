-- The links that show the same text as at least two others on their host.
-- uses: current_pages, page_text
SELECT url, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, count(*) OVER alike AS n_urls,
       min(url) OVER alike AS first_url
FROM current_pages JOIN page_text t USING (fetch_id)
WHERE response_code = 200 AND html IS NOT NULL
WINDOW alike AS (PARTITION BY host, t.page_text)
QUALIFY n_urls >= 3
