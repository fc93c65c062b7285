-- The exposure log when each visitor keeps one arm.
-- uses: assignment_upsert
SELECT visit_id, visitor_id, ts, survey_id, proposed_group,
       coalesce(a.treatment_group, proposed_group) AS treatment_group, referrer AS post_url,
       page_url AS job_ad_url, message
FROM proposed_arms LEFT JOIN assignment_upsert a USING (visitor_id)
LEFT JOIN treatments t ON t.treatment_group = coalesce(a.treatment_group, proposed_group)
