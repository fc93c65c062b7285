-- The published posts whose listing now reads differently.
-- uses: postings, current_listings
SELECT post_id, listing_id, posted_at,
       (SELECT min(later.scraped_at) FROM listings later
        WHERE later.id = listing_id AND later.scraped_at > posted_at
          AND [later.title, later.location, later.description]
              IS DISTINCT FROM [was.title, was.location, was.description]) AS first_changed_at,
       concat_ws(',', if(was.title IS DISTINCT FROM now.title, 'title', NULL),
                      if(was.location IS DISTINCT FROM now.location, 'location', NULL),
                      if(was.description IS DISTINCT FROM now.description, 'description', NULL)) AS changed,
       now.title, now.location, now.description
FROM postings
ASOF JOIN listings was ON was.id = listing_id AND posted_at >= was.scraped_at
JOIN current_listings now ON now.id = listing_id
WHERE changed <> '' AND post_id IN (SELECT id FROM posts WHERE status = 'publish')
