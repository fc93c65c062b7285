-- Each description as headings, lists and paragraphs.
-- uses: description_lines
WITH kinds AS (
    SELECT *, CASE WHEN regexp_full_match(line, '(-{3,})?') THEN 'dropped'
                   WHEN regexp_matches(line, '^##? ') THEN 'h2'
                   WHEN regexp_matches(line, '^###+ |^\*\*[^*]+\*\*$') THEN 'h3'
                   WHEN is_bullet THEN 'li' ELSE 'p' END AS tag
    FROM description_lines
), elements AS (
    SELECT id, line_no, tag,
           (CASE WHEN tag = 'p' THEN line WHEN line LIKE '**%' THEN line[3:-3]
                 ELSE line[instr(line, ' '):] END)
               .regexp_replace('^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
               .replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') AS text,
           tag = 'li' AND lag(tag, 1, '') OVER listing <> 'li' AS opens,
           tag = 'li' AND lead(tag, 1, '') OVER listing <> 'li' AS closes
    FROM kinds WINDOW listing AS (PARTITION BY id ORDER BY line_no)
)
SELECT id, coalesce(string_agg(if(opens, '<ul>', '') || format('<{0}>{1}</{0}>', tag, text) || if(closes, '</ul>', ''),
                               '' ORDER BY line_no) FILTER (tag <> 'dropped'), '') AS body_html
FROM elements GROUP BY id
