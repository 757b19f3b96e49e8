-- uses: register
known AS (SELECT * FROM inc_acc WHERE date_incident <= DATE '2025-03-15'),
k_surv AS (SELECT cle_bdf, date_incident AS s FROM known WHERE type_incident = 'PAIEMENT'),
k_direct AS (SELECT cle_bdf, date_incident AS i FROM known WHERE type_incident = 'SURENDETTEMENT'),
k_starts AS (
  SELECT d.cle_bdf, d.s, CAST(d.s + sc.payment_delay AS DATE) AS due,
         lead(d.s) OVER (PARTITION BY d.cle_bdf ORDER BY d.s) AS next_s
  FROM (SELECT DISTINCT cle_bdf, s FROM k_surv) d JOIN sched sc USING (cle_bdf)),
k_first AS (SELECT cle_bdf, min(s) AS s, arg_min(due, s) AS due FROM k_starts
            WHERE next_s IS NULL OR next_s >= due GROUP BY cle_bdf),
k_promo AS (SELECT f.* FROM k_first f WHERE NOT EXISTS (
              SELECT 1 FROM k_direct d WHERE d.cle_bdf = f.cle_bdf AND d.i < f.due)),
k_list AS (SELECT cle_bdf, i, 'SURENDETTEMENT' AS type_incident FROM k_direct
           UNION ALL SELECT cle_bdf, due, 'PAIEMENT' FROM k_promo),
ev AS (
  SELECT 'promotion' AS kind, cle_bdf, due AS due_date, s AS date_ref, 'PAIEMENT' AS type_incident FROM k_promo
  UNION ALL
  SELECT 'radiation', l.cle_bdf, CAST(l.i + sc.radiation_delay AS DATE), l.i, l.type_incident
  FROM k_list l JOIN sched sc USING (cle_bdf) WHERE sc.draw / 10000.0 < sc.radiation_share)
SELECT * FROM ev WHERE due_date BETWEEN DATE '2025-03-16' AND DATE '2025-04-14'
