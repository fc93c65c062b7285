-- Each listing as it was last scraped.
SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1
