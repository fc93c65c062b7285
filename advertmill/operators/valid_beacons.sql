-- Each valid beacon once, with its place among its visitor's and the arm that the visitor was shown.
WITH valid AS (
    SELECT DISTINCT * EXCLUDE (treatment_group), treatment_group::BIGINT AS proposed_group
    FROM exposure_beacons
    WHERE regexp_full_match(survey_id, '[1-9][0-9]{9}') AND regexp_full_match(treatment_group, '[0-4]')
)
SELECT valid.*, row_number() OVER visitor AS place,
       coalesce(a.treatment_group, first(proposed_group) OVER visitor) AS shown_group
FROM valid LEFT JOIN assignments a USING (visitor_id)
WINDOW visitor AS (PARTITION BY visitor_id ORDER BY ts, beacon_id)
