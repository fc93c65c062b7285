-- The versions of each listing.
WITH compared AS (
    SELECT *, lag(struct_pack(title, company, location, job_url_direct, description))
              OVER (PARTITION BY id ORDER BY scraped_at) AS was
    FROM (SELECT DISTINCT * FROM listings)
), starts AS (
    SELECT *, CASE WHEN was IS NOT NULL THEN concat_ws(',',
               if(title IS DISTINCT FROM was.title, 'title', NULL),
               if(company IS DISTINCT FROM was.company, 'company', NULL),
               if(location IS DISTINCT FROM was.location, 'location', NULL),
               if(job_url_direct IS DISTINCT FROM was.job_url_direct, 'job_url_direct', NULL),
               if(description IS DISTINCT FROM was.description, 'description', NULL)) END AS changed
    FROM compared WHERE changed IS DISTINCT FROM ''
)
SELECT id, (row_number() OVER listing)::INT AS version_no, scraped_at AS valid_from,
       lead(scraped_at) OVER listing AS valid_to, title, job_url_direct, changed
FROM starts WINDOW listing AS (PARTITION BY id ORDER BY scraped_at)
