-- The phrase rule's verdicts against the model's.
-- uses: soft404_phrase_scores, soft404_probabilities
SELECT if(score > 0.5, 'gone', 'live') AS rule_verdict,
       CASE WHEN prob_soft_404 IS NULL THEN 'unknown' WHEN prob_soft_404 > 0.5 THEN 'gone'
            ELSE 'live' END AS model_verdict,
       count(*) AS n_fetches, count(DISTINCT url) AS n_urls, count(*) / sum(count(*)) OVER () AS share
FROM page_snapshots JOIN soft404_phrase_scores USING (fetch_id) LEFT JOIN soft404_probabilities USING (fetch_id)
WHERE response_code = 200 AND html IS NOT NULL
GROUP BY 1, 2
