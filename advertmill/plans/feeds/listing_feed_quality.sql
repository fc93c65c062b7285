-- The feed's repeats, new listings and faults, per board and day.
WITH scrapes AS (
    SELECT *, scraped_at::DATE AS scrape_date, count(*) OVER (PARTITION BY id, scraped_at) AS copies,
           scraped_at = min(scraped_at) OVER (PARTITION BY id) AS is_new
    FROM listings QUALIFY row_number() OVER (PARTITION BY id, scraped_at) = 1
)
SELECT site, scrape_date, sum(copies)::BIGINT AS n_rows, n_rows - count(*) AS n_repeats,
       count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (job_url_direct IS NULL) AS n_no_link,
       count(*) FILTER (NOT regexp_matches(job_url_direct, '^https?://')) AS n_bad_link,
       count(*) FILTER (len(list_filter([title, company, location, description],
                                        lambda field: regexp_matches(field, '[^\t-\r\x85\pZ]'))) < 4) AS n_incomplete,
       count(*) FILTER (date_posted IS NULL OR date_posted > scrape_date) AS n_bad_date
FROM scrapes GROUP BY site, scrape_date
