-- The model's soft-404 answers for each fetch, read as numbers.
WITH parsed AS (
    SELECT fetch_id, reply_id, regexp_replace(reply, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN text::DOUBLE END AS p
    FROM soft404_replies
)
SELECT fetch_id, last(p ORDER BY reply_id) AS prob_soft_404,
       coalesce(prob_soft_404 NOT BETWEEN 0 AND 1, false) AS out_of_range,
       count(*) AS n_replies, count(*) - count(p) AS n_unreadable,
       coalesce(bool_or(p > 0.5) AND bool_or(p <= 0.5), false) AS disagree
FROM parsed GROUP BY fetch_id
