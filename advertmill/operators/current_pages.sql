-- The latest fetch of each url.
SELECT * FROM page_snapshots
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
