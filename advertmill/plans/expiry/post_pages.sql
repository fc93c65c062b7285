-- Each post's page and place among those of its status.
SELECT id AS post_id, status, n_newer // 100 + 1 AS page_no, (n_newer % 100 + 1)::INT AS page_position
FROM (SELECT *, row_number() OVER (PARTITION BY status ORDER BY id DESC) - 1 AS n_newer FROM posts)
