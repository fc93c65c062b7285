-- The weightiest "job is gone" phrase of each fetch.
-- uses: page_text
SELECT fetch_id,
       list_filter(['no longer available', 'page not found', 'position has been filled', 'expired'],
                   lambda wording: contains(lower(t.page_text), wording))[1] AS phrase,
       CASE WHEN t.page_text IS NULL THEN NULL WHEN phrase IS NULL THEN 0 WHEN phrase = 'expired' THEN 0.4
            WHEN phrase = 'position has been filled' THEN 0.8 ELSE 0.9 END::DOUBLE AS score
FROM page_text t
