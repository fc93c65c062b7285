-- How many current pages each keyword finds, and how many it finds alone.
-- uses: current_pages, page_text, screening_keywords
WITH readable AS (
    SELECT url, lower(t.page_text) AS text FROM current_pages JOIN page_text t USING (fetch_id)
    WHERE html IS NOT NULL AND response_code NOT BETWEEN 400 AND 599
), hits AS (
    SELECT url, keyword, count(*) OVER (PARTITION BY url) AS n_keywords
    FROM readable JOIN screening_keywords ON contains(text, keyword)
)
SELECT keyword, count(url) AS n_pages, count(*) FILTER (n_keywords = 1) AS n_only,
       count(url) / nullif((SELECT count(*) FROM readable), 0) AS page_share
FROM screening_keywords LEFT JOIN hits USING (keyword)
GROUP BY keyword
