-- Each advert's heading.
-- uses: location_parts
SELECT id, nullif(array_to_string(if(parts[-1] = 'US', array_pop_back(parts), parts), ', '), '') AS place,
       '<h2>' || nullif(concat_ws(' - ',
           nullif(regexp_replace(title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''), place
       ).replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'), '') || '</h2>' AS header
FROM current_listings JOIN location_parts USING (id)
