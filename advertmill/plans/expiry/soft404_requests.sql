-- One soft-404 question for each page that published posts link to.
-- uses: current_pages, soft404_probabilities
SELECT url, fetch_id, count(*) AS n_posts,
       'Is this page a soft 404? Answer from 0 to 1.' || chr(10) || html AS request,
       CASE WHEN response_code <> 200 THEN 'decided' WHEN prob_soft_404 IS NOT NULL THEN 'answered'
            ELSE 'send' END AS state
FROM posts JOIN current_pages ON url = meta.footnotes LEFT JOIN soft404_probabilities USING (fetch_id)
WHERE status = 'publish' AND url <> '' AND html IS NOT NULL
GROUP BY ALL
