-- The listings that a shared link or equal wording chain together.
-- uses: current_listings
WITH RECURSIVE worded AS (
    SELECT id, list_transform([company, title, location], lambda field:
               nullif(regexp_replace(lower(field), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')) AS wording
    FROM current_listings
), ties AS (
    SELECT id AS a, min(id) OVER (PARTITION BY wording) AS b FROM worded WHERE list_count(wording) = 3
    UNION
    SELECT id, min(id) OVER (PARTITION BY job_url_direct) FROM current_listings
    WHERE regexp_matches(job_url_direct, '^https?://') QUALIFY count(*) OVER (PARTITION BY job_url_direct) <= 20
), reached AS (
    SELECT id, id AS origin FROM current_listings
    UNION
    SELECT b, origin FROM reached JOIN (FROM ties UNION SELECT b, a FROM ties) ON a = id WHERE origin < b
)
SELECT id, cluster_id, count(*) OVER cluster AS cluster_size, (count(DISTINCT site) OVER cluster)::INT AS n_sites
FROM current_listings JOIN (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id) USING (id)
WINDOW cluster AS (PARTITION BY cluster_id)
