-- Every pair of a search and a current listing that answers it.
-- uses: search_requests, current_listings
SELECT search_id, l.id, l.site, l.date_posted
FROM searches s
JOIN search_requests r USING (search_id)
JOIN current_listings l ON contains(lower(l.title), lower(s.occupation))
                       AND contains(lower(l.location), lower(s.location)) AND l.date_posted >= r.since
WHERE l.site IN ('indeed', 'linkedin', 'zip_recruiter', 'google', 'glassdoor')
