-- The 20 newest matches per search and board.
-- uses: search_matches
SELECT *, (row_number() OVER (PARTITION BY search_id, site ORDER BY date_posted DESC, id))::INT AS result_rank
FROM search_matches QUALIFY result_rank <= 20
