-- The runs of consecutive answers in which a link was up or down.
WITH checks AS (
    SELECT url, fetched_at, fetch_id, if(response_code = 200, 'up', 'down') AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS starts
    FROM page_snapshots WHERE response_code IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS interval_no
    FROM checks
)
SELECT url, interval_no, state, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY interval_no) AS valid_to, count(*) AS n_fetches
FROM numbered GROUP BY url, interval_no, state
