-- Each search's earliest date, look-back hours, search phrase and export file name.
SELECT search_id,
       CASE WHEN regexp_full_match(since_text, '\d{1,2}/\d{1,2}/\d{4}') AND since_text NOT LIKE '%0000'
            THEN try_strptime(since_text, '%m/%d/%Y')::DATE END AS since,
       date_sub('hour', since::TIMESTAMP, TIMESTAMP '2026-02-16 10:30:00') AS hours_old,
       occupation || ' jobs near ' || location || ' since ' || since_text AS search_phrase,
       replace(lower(occupation), ' ', '_') AS occupation_slug,
       replace(lower(location), ' ', '_') AS location_slug,
       '2-16-2026_' || occupation_slug || '_' || location_slug || '_jobs.csv' AS export_name
FROM searches
