-- The verdict on every published post, by its link's code and the phrases on the page.
-- uses: current_pages, soft404_phrase_scores
SELECT id AS post_id, nullif(meta.footnotes, '') AS footnote, response_code, score,
       CASE WHEN response_code <> 200 OR score > 0.5 THEN 1
            WHEN response_code = 200 AND score <= 0.5 THEN 0 END::TINYINT AS is_invalid,
       if(is_invalid = 1, 'private', 'publish') AS new_status
FROM posts
LEFT JOIN current_pages ON url = nullif(meta.footnotes, '')
LEFT JOIN soft404_phrase_scores USING (fetch_id)
WHERE status = 'publish'
