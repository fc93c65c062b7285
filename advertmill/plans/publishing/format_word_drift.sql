-- The distinct words that the formatting model lost from and added to each description.
-- uses: current_listings, current_job_html
WITH texts AS (
    SELECT id, unnest(['description', 'company', 'allowed', 'reply']) AS origin,
           unnest([description, company,
                   concat_ws(' ', title, location, 'the hiring company',
                             (SELECT string_agg(message, ' ') FROM treatments)),
                   job_html.regexp_replace('<[^>]*>', ' ', 'g').regexp_replace('&#?[A-Za-z0-9]+;', ' ', 'g')]) AS text
    FROM current_listings JOIN current_job_html USING (id)
    WHERE description IS NOT NULL AND job_html IS NOT NULL
), words AS (
    SELECT id, word, bool_or(origin = 'description') AS given, bool_or(origin = 'company') AS in_company,
           bool_or(origin = 'allowed') AS allowed, bool_or(origin = 'reply') AS returned
    FROM (SELECT id, origin, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word FROM texts)
    GROUP BY ALL
)
SELECT id, (count(*) FILTER (given AND NOT in_company))::INT AS n_source,
       (count(*) FILTER (given AND NOT in_company AND NOT returned))::INT AS n_lost,
       (count(*) FILTER (returned AND NOT given AND NOT allowed))::INT AS n_added,
       n_lost / nullif(n_source, 0) AS lost_share
FROM words GROUP BY id
