-- Each listing's postal address. Merging into an empty object drops the null keys.
-- uses: location_parts
SELECT id, CASE WHEN len(parts) >= 2 THEN parts[1] END AS city, parts[2] AS region, 'US' AS country,
       json_merge_patch('{}', json_object('@type', 'PostalAddress', 'addressCountry', country,
                                          'addressLocality', city, 'addressRegion', region))::VARCHAR AS address
FROM location_parts
