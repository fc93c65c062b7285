-- Whether each fetch loaded and states qualifications.
-- uses: page_text, screening_keywords
WITH flagged AS (
    SELECT *, coalesce(response_code NOT BETWEEN 400 AND 599, false) AS page_ok,
           EXISTS (FROM screening_keywords WHERE contains(lower(t.page_text), keyword)) AS has_keyword
    FROM page_snapshots JOIN page_text t USING (fetch_id)
)
SELECT fetch_id, url, page_ok, (page_ok AND has_keyword)::BIGINT AS qualifications,
       CASE WHEN page_ok AND has_keyword THEN html END AS original_html
FROM flagged
