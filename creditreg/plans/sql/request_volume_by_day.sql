-- uses: register
first_inc AS (SELECT cle_bdf, min(date_incident) AS f FROM inc_acc GROUP BY cle_bdf),
j AS (SELECT q.date_consultation, q.cle_bdf, (fi.f IS NOT NULL AND fi.f <= q.date_consultation) AS known
      FROM req_acc q LEFT JOIN first_inc fi USING (cle_bdf))
SELECT date_consultation, count(*) AS n_requests, count(DISTINCT cle_bdf) AS n_clients,
       count(*) FILTER (WHERE known) AS n_known,
       (count(*) FILTER (WHERE known)) / count(*) AS share_known
FROM j GROUP BY date_consultation
