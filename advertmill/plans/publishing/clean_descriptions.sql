-- Each description without dividers, symbols or extra white space.
-- uses: current_listings
SELECT id, coalesce(description, '')
           .regexp_replace('-{3,}', ' ', 'g')
           .regexp_replace('[^\pL\pN_.,;:()&/\t-\r\x1c-\x1f\x85\pZ-]', '', 'g')
           .regexp_replace('[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')
           .trim() AS clean_description
FROM current_listings
