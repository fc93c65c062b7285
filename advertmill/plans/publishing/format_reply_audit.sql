-- Every reply of the formatting model, checked against the formatting rules.
-- uses: current_listings
WITH replies AS (
    SELECT reply_id, listing_id, coalesce(reply, '') AS html,
           lower(regexp_replace(company, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS company
    FROM format_replies LEFT JOIN current_listings ON id = listing_id
)
SELECT reply_id, listing_id,
       contains(html, '```') AS has_fence,
       regexp_matches(lower(html), '<!doctype|<html|<body') AS has_wrapper,
       regexp_matches(lower(html), '^[\t-\r\x85\pZ]*<h2') AS has_header,
       len(list_filter(range(5), lambda arm: len(string_split(html, 'id="treat' || arm || '"')) = 2))::INT AS n_arms,
       contains(html, '<p id="treat0"')
           AND split_part(html, '<p id="treat0"', 1).regexp_replace('(?s)<!--.*?-->', '', 'g')
                   .regexp_matches('(?i)</ul>[\t-\r\x85\pZ]*$') AS under_list,
       coalesce(company <> '' AND contains(replace(lower(html), '&amp;', '&'), company), false) AS company_leak,
       has_header AND under_list AND n_arms = 5 AND NOT (has_fence OR has_wrapper OR company_leak) AS passes
FROM replies
