-- The verdict on every published post, by its link's code and the model's answer.
-- uses: current_pages, soft404_probabilities
SELECT id AS post_id, nullif(meta.footnotes, '') AS footnote, response_code, prob_soft_404,
       CASE WHEN response_code <> 200 OR prob_soft_404 > 0.5 THEN 1
            WHEN response_code = 200 AND prob_soft_404 <= 0.5 THEN 0 END::TINYINT AS is_invalid,
       if(is_invalid = 1, 'private', 'publish') AS new_status
FROM posts
LEFT JOIN current_pages ON url = nullif(meta.footnotes, '')
LEFT JOIN soft404_probabilities USING (fetch_id)
WHERE status = 'publish'
