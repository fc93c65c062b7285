-- The effect of any message, by how many requirements the advert lists.
-- uses: experiment_units, qualification_items
WITH adverts AS (
    SELECT link, max(item_no) AS n_items
    FROM current_listings JOIN qualification_items USING (id) JOIN posts ON meta.footnotes = job_url_direct
    WHERE job_url_direct <> '' GROUP BY link
)
SELECT CASE WHEN n_items <= 3 THEN '1-3' WHEN n_items <= 5 THEN '4-5' WHEN n_items > 5 THEN '6+'
            ELSE 'unknown' END AS band,
       count(*) FILTER (treatment_group = 0) AS n_control, count(*) FILTER (treatment_group > 0) AS n_treated,
       avg(continued::INT) FILTER (treatment_group = 0) AS control_rate,
       avg(continued::INT) FILTER (treatment_group > 0) AS treated_rate, treated_rate - control_rate AS effect
FROM experiment_units LEFT JOIN adverts ON link = regexp_extract(job_ad_url, '^[^?#]*')
GROUP BY band
