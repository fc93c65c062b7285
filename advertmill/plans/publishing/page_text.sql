-- The visible text of every fetch. This statement knows the ten commonest named entities only.
WITH stretches AS (
    SELECT fetch_id, regexp_split_to_array(html,
               '(?is)<!--.*?(?:-->|$)'
               || '|<script(?:[\s/][^>]*)?(?:>|$).*?(?:</script(?:[\s/][^>]*)?>|$)'
               || '|<style(?:[\s/][^>]*)?(?:>|$).*?(?:</style(?:[\s/][^>]*)?>|$)'
               || '|<template(?:[\s/][^>]*)?(?:>|$).*?(?:</template(?:[\s/][^>]*)?>|$)'
               || '|</?(?-i:[A-Za-z])(?:=\s*"[^"]*"?|=\s*''[^'']*''?|[^>])*>?'
               || '|<[!?/][^>]*>?') AS stretches
    FROM page_snapshots
), pieces AS (
    SELECT fetch_id, regexp_extract_all(array_to_string(list_filter(stretches, lambda s: s <> ''), ' '),
                                        '&#?\w+;|&|[^&]+') AS pieces
    FROM stretches
)
SELECT fetch_id, array_to_string(list_transform(pieces, lambda p: CASE
           WHEN regexp_full_match(p, '&#\d+;') THEN chr(p[3:-2]::INT)
           WHEN regexp_full_match(p, '&#[xX][[:xdigit:]]+;') THEN chr(('0x' || p[4:-2])::INT)
           ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
                              '&nbsp;': chr(160), '&copy;': '©', '&middot;': '·', '&rsquo;': '’',
                              '&ndash;': '–'}[p], p) END), '') AS page_text
FROM pieces
