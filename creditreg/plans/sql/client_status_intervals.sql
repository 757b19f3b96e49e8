-- uses: register
evd AS (SELECT cle_bdf, s AS e FROM surv WHERE s <= DATE '2025-06-30'
        UNION SELECT cle_bdf, i FROM listings WHERE i <= DATE '2025-06-30'),
st AS (
  SELECT v.cle_bdf, v.e,
    (SELECT max({'i': l.i, 'direct': l.is_direct, 's': l.s}) FROM listings l
     WHERE l.cle_bdf = v.cle_bdf AND l.i <= v.e) AS b,
    (SELECT max(x.s) FROM surv x WHERE x.cle_bdf = v.cle_bdf AND x.s <= v.e) AS ls
  FROM evd v),
tri AS (
  SELECT cle_bdf, e,
    CASE WHEN b IS NOT NULL THEN 'INSCRIT' WHEN ls IS NOT NULL THEN 'SURVEILLANCE' ELSE 'NON_INSCRIT' END
      AS statut_ficp,
    CASE WHEN b IS NOT NULL THEN b.s ELSE ls END AS date_surveillance,
    b.i AS date_inscription
  FROM st),
chg AS (
  SELECT *, lag({'a': statut_ficp, 'b': date_surveillance, 'c': date_inscription})
              OVER (PARTITION BY cle_bdf ORDER BY e) AS prev
  FROM tri)
SELECT cle_bdf, statut_ficp, date_surveillance, date_inscription, e AS valid_from,
  coalesce(CAST(lead(e) OVER (PARTITION BY cle_bdf ORDER BY e) - 1 AS DATE), DATE '2025-06-30') AS valid_to
FROM chg
WHERE prev IS NULL OR prev IS DISTINCT FROM {'a': statut_ficp, 'b': date_surveillance, 'c': date_inscription}
