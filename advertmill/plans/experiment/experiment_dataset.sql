-- Every valid beacon with its advert as it was posted, and its outcome.
-- uses: valid_beacons, continue_attribution, postings
WITH adverts AS (
    SELECT postings.*, title, company, location,
           (SELECT last(reply ORDER BY reply_id) FROM format_replies r
            WHERE r.listing_id = postings.listing_id AND replied_at <= posted_at) AS advert
    FROM postings ASOF LEFT JOIN listings ON id = listing_id AND posted_at >= scraped_at
)
SELECT beacon_id, visitor_id, ts, shown_group, post_id, listing_id, posted_at, title, company, location,
       contains(advert, 'id="treat' || shown_group || '"') AS message_present,
       EXISTS (FROM continue_attribution c WHERE c.beacon_id = b.beacon_id) AS continued
FROM valid_beacons b
LEFT JOIN (SELECT link, min(id) AS post_id FROM posts GROUP BY link) ON link = regexp_extract(job_ad_url, '^[^?#]*')
LEFT JOIN adverts USING (post_id)
