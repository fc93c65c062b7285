-- Where each moved link ends. Walking back from the addresses that stay never enters a circle.
-- uses: current_pages
WITH RECURSIVE moves AS (
    SELECT url, final_url FROM current_pages WHERE final_url NOT IN ('', url)
), ended AS (
    SELECT url, final_url AS target_url, 1::BIGINT AS hops FROM moves WHERE final_url NOT IN (SELECT url FROM moves)
    UNION ALL
    SELECT moves.url, target_url, hops + 1 FROM moves JOIN ended ON moves.final_url = ended.url
)
SELECT moves.url, target_url, hops, response_code AS target_code, hops IS NULL AS in_loop
FROM moves LEFT JOIN ended ON ended.url = moves.url LEFT JOIN current_pages p ON p.url = target_url
