-- Each host's fetches by kind of answer.
SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, count(*) AS n_fetches, count(DISTINCT url) AS n_urls,
       count(*) FILTER (response_code = 200) AS n_ok,
       count(*) FILTER (response_code IN (401, 403, 429)) AS n_blocked,
       count(*) FILTER (response_code IN (404, 410)) AS n_gone,
       count(*) FILTER (response_code BETWEEN 500 AND 599) AS n_server_error,
       count(*) FILTER (response_code IS NULL) AS n_no_answer,
       n_fetches - n_ok - n_blocked - n_gone - n_server_error - n_no_answer AS n_other,
       n_ok / n_fetches AS ok_share, max(fetched_at) FILTER (response_code = 200) AS last_ok_at
FROM page_snapshots GROUP BY host
