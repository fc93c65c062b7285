-- Each press with the last valid beacon of its survey id in the hour before.
-- uses: valid_beacons
SELECT continue_id, beacon_id, visitor_id, job_ad_url, date_sub('second', b.ts, c.ts) AS wait_seconds, shown_group
FROM continue_events c
LEFT JOIN valid_beacons b ON b.survey_id = c.survey_id AND c.ts BETWEEN b.ts AND b.ts + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY continue_id ORDER BY b.ts DESC, beacon_id DESC) = 1
