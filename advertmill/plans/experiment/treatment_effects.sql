-- Each arm's rate of pressing Continue, against the control arm's.
-- uses: experiment_units
WITH arms AS (
    SELECT treatment_group, count(*) AS n_units, count(*) FILTER (continued) AS n_continued,
           n_continued / n_units AS rate
    FROM experiment_units GROUP BY treatment_group
)
SELECT a.*, a.rate - c.rate AS effect,
       sqrt(a.rate * (1 - a.rate) / a.n_units + c.rate * (1 - c.rate) / c.n_units) AS std_error
FROM arms a LEFT JOIN arms c ON c.treatment_group = 0 AND a.treatment_group <> 0
