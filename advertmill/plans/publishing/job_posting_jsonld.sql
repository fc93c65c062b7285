-- Each listing's JobPosting script, and the values in it.
-- uses: clean_descriptions, listing_addresses
SELECT id,
       '<script type="application/ld+json">' || json_merge_patch('{}', json_object(
           '@context', 'https://schema.org/', '@type', 'JobPosting',
           'title', title, 'description', clean_description,
           'identifier', json_object('@type', 'PropertyValue', 'name', 'Example Jobs', 'value', id),
           'datePosted', '2026-02-16', 'validThrough', '2026-04-17', 'employmentType', 'FULL_TIME',
           'hiringOrganization', json_object('@type', 'Organization', 'name', company),
           'jobLocation', json_object('@type', 'Place', 'address', address::JSON)
       )).replace('<', '\u003c') || '</script>' AS google_ad_scripts,
       title, clean_description AS description, company, city, region,
       DATE '2026-02-16' AS date_posted, DATE '2026-04-17' AS valid_through
FROM current_listings JOIN clean_descriptions USING (id) JOIN listing_addresses USING (id)
