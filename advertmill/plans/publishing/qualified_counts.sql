-- The qualified listings per board and posting date.
-- uses: qualified_listings
SELECT site, date_posted, count(q.id) AS n_qualified
FROM current_listings l LEFT JOIN qualified_listings q ON q.id = l.id
GROUP BY ALL
