-- uses: register
keys AS (SELECT cle_bdf FROM inc_acc UNION SELECT cle_bdf FROM req_acc),
best AS (
  SELECT cle_bdf, max({'i': i, 'direct': is_direct, 's': s}) AS b
  FROM listings WHERE i <= DATE '2025-03-15' GROUP BY cle_bdf),
last_s AS (SELECT cle_bdf, max(s) AS ls FROM surv WHERE s <= DATE '2025-03-15' GROUP BY cle_bdf)
SELECT k.cle_bdf,
  CASE WHEN b.b IS NOT NULL THEN 'INSCRIT' WHEN ls.ls IS NOT NULL THEN 'SURVEILLANCE' ELSE 'NON_INSCRIT' END
    AS statut_ficp,
  CASE WHEN b.b IS NOT NULL THEN b.b.s ELSE ls.ls END AS date_surveillance,
  b.b.i AS date_inscription
FROM keys k LEFT JOIN best b USING (cle_bdf) LEFT JOIN last_s ls USING (cle_bdf)
