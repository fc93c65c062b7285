-- The Kaplan-Meier curve of employer links, by days.
-- uses: soft404_probabilities
WITH checks AS (
    SELECT url, fetched_at, response_code <> 200 OR coalesce(prob_soft_404 > 0.5, false) AS bad,
           min(fetched_at) FILTER (NOT bad) OVER (PARTITION BY url) AS started
    FROM page_snapshots LEFT JOIN soft404_probabilities USING (fetch_id) WHERE response_code IS NOT NULL
), lives AS (
    SELECT min(fetched_at) FILTER (bad AND fetched_at > started) AS died,
           date_sub('day', started, coalesce(died, max(fetched_at))) AS age_days
    FROM checks WHERE started IS NOT NULL GROUP BY url, started
), ages AS (
    SELECT age_days, (sum(count(*)) OVER (ORDER BY age_days DESC))::BIGINT AS n_at_risk, count(died) AS n_died,
           count(*) - count(died) AS n_censored
    FROM lives GROUP BY age_days
)
SELECT *, product(1 - n_died / n_at_risk) OVER (ORDER BY age_days) AS survival FROM ages
