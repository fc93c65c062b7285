-- Each view once, with its page and its two draws.
SELECT DISTINCT *,
       regexp_extract(page_url, '^[^?#]*') AS page,
       [0, 0, 0, 0, 1, 2, 3, 4][('0x' || md5('arm:42:' || visit_id)[:8])::BIGINT % 8 + 1]::BIGINT AS proposed_group,
       1000000000 + ('0x' || md5('survey:42:' || visit_id)[:15])::BIGINT % 9000000000 AS survey_id
FROM visits
