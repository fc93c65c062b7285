-- How many listings of each search are left after each step.
-- uses: capped_search_results, qualified_listings
SELECT s.search_id, count(m.id) AS n_matched, count(k.id) AS n_kept, count(l.job_url_direct) AS n_linked,
       count(*) FILTER (p.response_code NOT BETWEEN 400 AND 599) AS n_reachable, count(q.id) AS n_qualified
FROM searches s
LEFT JOIN search_matches m ON m.search_id = s.search_id
LEFT JOIN capped_search_results k ON k.search_id = m.search_id AND k.id = m.id
LEFT JOIN current_listings l ON l.id = k.id
LEFT JOIN current_pages p ON p.url = l.job_url_direct
LEFT JOIN qualified_listings q ON q.id = k.id
GROUP BY s.search_id
