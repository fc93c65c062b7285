-- The trimmed, non-empty parts of each listing's location.
-- uses: current_listings
SELECT id, regexp_extract_all(location, '[^,\t-\r\x85\pZ](?:[^,]*[^,\t-\r\x85\pZ])?') AS parts
FROM current_listings
