-- Each new visitor at their first valid beacon, and whether they pressed Continue within the hour.
-- uses: valid_beacons
SELECT visitor_id, ts, post_url, job_ad_url, proposed_group AS treatment_group,
       EXISTS (FROM continue_events c
               WHERE c.survey_id = b.survey_id AND c.ts BETWEEN b.ts AND b.ts + INTERVAL 1 HOUR) AS continued
FROM valid_beacons b ANTI JOIN assignments USING (visitor_id)
WHERE place = 1
