-- The exposure log when every view draws afresh.
-- uses: proposed_arms
SELECT visit_id, visitor_id, ts, survey_id, proposed_group AS treatment_group, referrer AS post_url,
       page_url AS job_ad_url, message
FROM proposed_arms LEFT JOIN treatments t ON t.treatment_group = proposed_group
