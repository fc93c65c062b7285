-- The survey ids that several beacons carry.
SELECT survey_id, count(DISTINCT beacon_id) AS n_beacons, count(DISTINCT visitor_id) AS n_visitors,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM exposure_beacons WHERE regexp_full_match(survey_id, '[1-9][0-9]{9}')
GROUP BY survey_id HAVING n_beacons >= 2
