-- The items of the first list under each description's first qualifications heading.
-- uses: description_lines, screening_keywords
WITH anchors AS (
    SELECT id, min(line_no) AS anchor
    FROM description_lines JOIN screening_keywords ON contains(lower(line), keyword)
    WHERE NOT is_bullet GROUP BY id
), bullets AS (
    SELECT id, line, row_number() OVER listing AS item_no, line_no - min(line_no) OVER listing + 1 AS distance
    FROM description_lines JOIN anchors USING (id)
    WHERE is_bullet AND line_no > anchor
    WINDOW listing AS (PARTITION BY id ORDER BY line_no)
)
SELECT id, item_no::INT AS item_no, regexp_replace(line, '^.[\t-\r\x85\pZ]+', '') AS item,
       try_cast(regexp_extract(item, '(?i)(?:^|\D)(\d\d?)(?:\+|-\d\d?)? year', 1) AS INT) AS min_years
FROM bullets WHERE item_no = distance
