-- The trimmed lines of each current description.
-- uses: current_listings
SELECT id, line_no, regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS line,
       line[:2] IN ('* ', '- ', '• ') AS is_bullet
FROM (SELECT id, unnest(lines) AS raw, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT id, string_split(coalesce(description, ''), chr(10)) AS lines FROM current_listings))
