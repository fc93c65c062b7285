-- A daily chi-square test of the arms that browsers drew.
-- uses: valid_beacons
WITH daily AS (
    SELECT ts::DATE AS view_date, count(*) AS n_beacons, count(*) FILTER (proposed_group = 0) AS n_arm0,
           count(*) FILTER (proposed_group = 1) AS n_arm1, count(*) FILTER (proposed_group = 2) AS n_arm2,
           count(*) FILTER (proposed_group = 3) AS n_arm3, count(*) FILTER (proposed_group = 4) AS n_arm4
    FROM valid_beacons GROUP BY view_date
)
SELECT *, (n_arm0 - n_beacons / 2) ** 2 / (n_beacons / 2) + (n_arm1 - n_beacons / 8) ** 2 / (n_beacons / 8)
          + (n_arm2 - n_beacons / 8) ** 2 / (n_beacons / 8) + (n_arm3 - n_beacons / 8) ** 2 / (n_beacons / 8)
          + (n_arm4 - n_beacons / 8) ** 2 / (n_beacons / 8) AS chi_square,
       chi_square > 18.467 AS suspect
FROM daily
