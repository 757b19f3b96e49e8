-- uses: register
ld AS (
  SELECT l.type_incident, l.i AS date_inscription,
    CASE WHEN sc.draw / 10000.0 < sc.radiation_share
          AND CAST(l.i + sc.radiation_delay AS DATE) <= DATE '2025-06-30'
         THEN sc.radiation_delay END AS days_listed
  FROM listings l JOIN sched sc USING (cle_bdf)
  WHERE l.i <= DATE '2025-06-30')
SELECT CAST(date_trunc('month', date_inscription) AS DATE) AS month, type_incident,
       count(*) AS n_inscriptions, count(days_listed) AS n_radiated,
       count(days_listed) / count(*) AS share_radiated, avg(days_listed) AS avg_days_listed
FROM ld GROUP BY ALL
