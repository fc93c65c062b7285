-- Whether each set-to-private request worked.
SELECT DISTINCT receipt_id, post_id, response_code, response_code IS NOT DISTINCT FROM 200 AS ok,
       CASE WHEN NOT ok THEN left(coalesce(body, ''), 200) END AS detail
FROM update_receipts
