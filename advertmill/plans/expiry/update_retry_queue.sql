-- The posts whose last set-to-private request failed.
WITH since_success AS (
    FROM (SELECT DISTINCT * FROM update_receipts)
    QUALIFY count(*) FILTER (response_code = 200)
            OVER (PARTITION BY post_id ORDER BY sent_at DESC, receipt_id DESC) = 0
)
SELECT post_id, count(*) AS n_failures, min(sent_at) AS failing_since,
       last(response_code ORDER BY sent_at, receipt_id) AS last_code,
       if(n_failures < 5 AND (last_code IS NULL OR last_code = 429 OR last_code BETWEEN 500 AND 599),
          'retry', 'review') AS action
FROM since_success GROUP BY post_id
