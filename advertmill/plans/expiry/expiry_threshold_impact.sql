-- The published posts by verdict, at each threshold.
-- uses: expiry_sweep
WITH classes AS (
    SELECT pct, post_id, CASE WHEN response_code <> 200 THEN 'hard' WHEN prob_soft_404 > pct / 100 THEN 'soft'
                              WHEN response_code = 200 AND prob_soft_404 IS NOT NULL THEN 'kept'
                              ELSE 'undecided' END AS class
    FROM range(0, 101, 10) thresholds(pct) LEFT JOIN expiry_sweep ON true
)
SELECT pct::INT AS threshold_pct, count(post_id) FILTER (class = 'hard') AS n_hard,
       count(post_id) FILTER (class = 'soft') AS n_soft, count(post_id) FILTER (class = 'kept') AS n_kept,
       count(post_id) FILTER (class = 'undecided') AS n_undecided
FROM classes GROUP BY pct
