-- uses: register
pairs AS (SELECT DISTINCT cle_bdf, date_consultation AS d FROM req_acc),
best AS (
  SELECT p.cle_bdf, p.d, max({'i': l.i, 'direct': l.is_direct, 's': l.s}) AS b
  FROM pairs p JOIN listings l ON l.cle_bdf = p.cle_bdf
   AND ((l.is_direct = 1 AND l.i <= p.d) OR (l.is_direct = 0 AND l.i < p.d))
  GROUP BY p.cle_bdf, p.d),
rad_first AS (SELECT cle_bdf, i, min(r) AS r FROM rads GROUP BY cle_bdf, i)
SELECT q.request_id, q.cle_bdf, q.date_consultation, b.b.i AS date_inscription, rf.r AS date_radiation
FROM req_acc q
JOIN best b ON b.cle_bdf = q.cle_bdf AND b.d = q.date_consultation
JOIN rad_first rf ON rf.cle_bdf = q.cle_bdf AND rf.i = b.b.i
WHERE rf.r <= q.date_consultation
