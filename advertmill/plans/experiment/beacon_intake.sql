-- Every beacon, with the reason for its rejection or the arm that it was answered with.
-- uses: valid_beacons
SELECT DISTINCT beacon_id, b.visitor_id,
       CASE WHEN v.survey_id IS NOT NULL THEN NULL
            WHEN regexp_full_match(b.survey_id, '[1-9][0-9]{9}') THEN 'treatment_group'
            ELSE 'survey_id' END AS reject_reason,
       v.survey_id::BIGINT AS survey_id, proposed_group, shown_group
FROM exposure_beacons b LEFT JOIN valid_beacons v USING (beacon_id)
