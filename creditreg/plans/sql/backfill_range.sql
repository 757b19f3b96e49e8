-- uses: register
pairs AS (SELECT DISTINCT cle_bdf, date_consultation AS d FROM req_acc
          WHERE date_consultation BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
best AS (
  SELECT p.cle_bdf, p.d, max({'i': l.i, 'direct': l.is_direct, 's': l.s}) AS b
  FROM pairs p JOIN listings l ON l.cle_bdf = p.cle_bdf
   AND ((l.is_direct = 1 AND l.i <= p.d) OR (l.is_direct = 0 AND l.i < p.d))
  GROUP BY p.cle_bdf, p.d),
last_s AS (
  SELECT p.cle_bdf, p.d, max(v.s) AS ls
  FROM pairs p JOIN surv v ON v.cle_bdf = p.cle_bdf AND v.s <= p.d
  GROUP BY p.cle_bdf, p.d)
SELECT 'inscription' AS area, cle_bdf, 'SURVEILLANCE' AS statut_ficp, 'PAIEMENT' AS type_incident,
       NULL::DATE AS date_consultation, s AS date_surveillance, NULL::DATE AS date_inscription,
       NULL::DATE AS date_radiation
FROM surv WHERE s BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
UNION ALL
SELECT 'inscription', cle_bdf, 'INSCRIT', type_incident, NULL, s, i, NULL
FROM listings WHERE i BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
UNION ALL
SELECT 'radiation', cle_bdf, NULL, type_incident, NULL, NULL, i, r
FROM rads WHERE r BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
UNION ALL
SELECT 'consultation', q.cle_bdf,
  CASE WHEN b.b IS NOT NULL THEN 'INSCRIT' WHEN ls.ls IS NOT NULL THEN 'SURVEILLANCE' ELSE 'NON_INSCRIT' END,
  NULL, q.date_consultation,
  CASE WHEN b.b IS NOT NULL THEN b.b.s ELSE ls.ls END, b.b.i, NULL
FROM req_acc q
LEFT JOIN best b ON b.cle_bdf = q.cle_bdf AND b.d = q.date_consultation
LEFT JOIN last_s ls ON ls.cle_bdf = q.cle_bdf AND ls.d = q.date_consultation
WHERE q.date_consultation BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
