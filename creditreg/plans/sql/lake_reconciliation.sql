-- uses: lake
published AS (
  SELECT root, 'inscription' AS area, cle_bdf, date_inscription AS event_date, date_surveillance AS date_ref
  FROM ins WHERE statut_ficp = 'INSCRIT' AND type_incident = 'PAIEMENT'
  UNION ALL
  SELECT root, 'radiation', cle_bdf, date_radiation, date_inscription FROM rad),
e AS (SELECT root, area, cle_bdf, event_date, date_ref, count(*) AS n FROM expected_events GROUP BY ALL),
p AS (SELECT root, area, cle_bdf, event_date, date_ref, count(*) AS n FROM published GROUP BY ALL),
j AS (
  SELECT coalesce(e.root, p.root) AS root, coalesce(e.area, p.area) AS area, coalesce(e.cle_bdf, p.cle_bdf) AS cle_bdf,
         coalesce(e.event_date, p.event_date) AS event_date, coalesce(e.date_ref, p.date_ref) AS date_ref,
         coalesce(e.n, 0) AS n_exp, coalesce(p.n, 0) AS n_pub
  FROM e FULL JOIN p ON e.root IS NOT DISTINCT FROM p.root AND e.area IS NOT DISTINCT FROM p.area
    AND e.cle_bdf IS NOT DISTINCT FROM p.cle_bdf AND e.event_date IS NOT DISTINCT FROM p.event_date
    AND e.date_ref IS NOT DISTINCT FROM p.date_ref)
SELECT root, area, cle_bdf, event_date, date_ref,
       CASE WHEN n_exp > n_pub THEN 'missing' ELSE 'unexpected' END AS status, CAST(abs(n_exp - n_pub) AS BIGINT) AS n
FROM j WHERE n_exp <> n_pub
