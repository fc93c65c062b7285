-- What each board contributes.
-- uses: qualified_listings
SELECT site, count(*) AS n_listings, count(l.job_url_direct) AS n_linked, count(q.id) AS n_qualified,
       count(DISTINCT q.job_url_direct) AS n_links,
       count(DISTINCT q.job_url_direct) FILTER (n_sites = 1) AS n_sole_links
FROM (SELECT *, count(DISTINCT site) OVER (PARTITION BY job_url_direct) AS n_sites FROM current_listings) l
LEFT JOIN qualified_listings q ON q.id = l.id
GROUP BY site
