-- uses: register
ld AS (
  SELECT l.cle_bdf, l.type_incident, l.i AS date_inscription,
    CASE WHEN sc.draw / 10000.0 < sc.radiation_share
          AND CAST(l.i + sc.radiation_delay AS DATE) <= DATE '2025-06-30'
         THEN CAST(l.i + sc.radiation_delay AS DATE) END AS date_radiation
  FROM listings l JOIN sched sc USING (cle_bdf)
  WHERE l.i <= DATE '2025-06-30')
SELECT cle_bdf, type_incident, date_inscription, date_radiation,
       CAST(date_radiation - date_inscription AS INTEGER) AS days_listed
FROM ld
