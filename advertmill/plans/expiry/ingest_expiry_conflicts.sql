-- The qualified listings that the sweep would take down.
-- uses: qualified_listings, soft404_probabilities
SELECT id, job_url_direct, response_code, prob_soft_404, if(response_code = 200, 'soft_404', 'status') AS reason
FROM qualified_listings JOIN current_pages ON url = job_url_direct LEFT JOIN soft404_probabilities USING (fetch_id)
WHERE response_code <> 200 OR prob_soft_404 > 0.5
