-- Views and visitors per week and referring host.
SELECT date_trunc('week', ts)::DATE AS week_start,
       CASE WHEN coalesce(referrer, '') = '' THEN '(direct)' WHEN NOT contains(referrer, '://') THEN '(other)'
            ELSE lower(regexp_extract(referrer, '://([^/?#]*)', 1)) END AS source,
       count(*) AS n_views, count(DISTINCT visitor_id) AS n_visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS view_share
FROM (SELECT DISTINCT * FROM visits) GROUP BY week_start, source
