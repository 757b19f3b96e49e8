-- uses: register
cal AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
first_listing AS (SELECT cle_bdf, min(i) AS fl FROM listings GROUP BY cle_bdf),
first_watch AS (SELECT cle_bdf, min(s) AS fw FROM surv GROUP BY cle_bdf),
first_removal AS (SELECT cle_bdf, min(r) AS fr FROM rads GROUP BY cle_bdf),
kk AS (SELECT k.cle_bdf, fl.fl, fw.fw, fr.fr FROM (SELECT DISTINCT cle_bdf FROM inc_acc) k
       LEFT JOIN first_listing fl USING (cle_bdf) LEFT JOIN first_watch fw USING (cle_bdf)
       LEFT JOIN first_removal fr USING (cle_bdf))
SELECT c.day,
  (SELECT count(*) FROM kk WHERE kk.fw <= c.day AND (kk.fl IS NULL OR kk.fl > c.day)) AS n_surveillance,
  (SELECT count(*) FROM kk WHERE kk.fl <= c.day) AS n_inscrit,
  (SELECT count(*) FROM kk WHERE kk.fr <= c.day) AS n_radiated,
  (SELECT count(*) FROM inc_acc WHERE date_incident = c.day) AS new_incidents
FROM cal c
