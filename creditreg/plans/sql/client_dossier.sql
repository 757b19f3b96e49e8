-- uses: register
keys AS (SELECT DISTINCT cle_bdf FROM inc_acc),
sv AS (SELECT cle_bdf, list_sort(list(DISTINCT s)) AS surveillances FROM surv GROUP BY cle_bdf),
li AS (SELECT cle_bdf, list_sort(list({'date_inscription': i, 'type_incident': type_incident})) AS inscriptions
       FROM listings WHERE i <= DATE '2025-06-30' GROUP BY cle_bdf),
ra AS (SELECT cle_bdf, list_sort(list(r)) AS radiations FROM rads WHERE r <= DATE '2025-06-30' GROUP BY cle_bdf),
nr AS (SELECT cle_bdf, count(*) AS n_requests FROM req_acc GROUP BY cle_bdf),
best AS (SELECT cle_bdf, max({'i': i, 'direct': is_direct, 's': s}) AS b FROM listings
         WHERE i <= DATE '2025-06-30' GROUP BY cle_bdf),
last_s AS (SELECT cle_bdf, max(s) AS ls FROM surv WHERE s <= DATE '2025-06-30' GROUP BY cle_bdf)
SELECT k.cle_bdf, coalesce(sv.surveillances, []) AS surveillances, coalesce(li.inscriptions, []) AS inscriptions,
       coalesce(ra.radiations, []) AS radiations, coalesce(nr.n_requests, 0) AS n_requests,
       CASE WHEN b.b IS NOT NULL THEN 'INSCRIT' WHEN ls.ls IS NOT NULL THEN 'SURVEILLANCE' ELSE 'NON_INSCRIT' END
         AS status_at_end
FROM keys k LEFT JOIN sv USING (cle_bdf) LEFT JOIN li USING (cle_bdf) LEFT JOIN ra USING (cle_bdf)
LEFT JOIN nr USING (cle_bdf) LEFT JOIN best b USING (cle_bdf) LEFT JOIN last_s ls USING (cle_bdf)
