-- uses: register
pairs AS (SELECT DISTINCT cle_bdf, date_consultation AS d FROM req_acc),
has_listing AS (
  SELECT DISTINCT p.cle_bdf, p.d FROM pairs p JOIN listings l ON l.cle_bdf = p.cle_bdf
   AND ((l.is_direct = 1 AND l.i <= p.d) OR (l.is_direct = 0 AND l.i < p.d))),
last_s AS (
  SELECT p.cle_bdf, p.d, max(v.s) AS ls FROM pairs p JOIN surv v ON v.cle_bdf = p.cle_bdf AND v.s <= p.d
  GROUP BY p.cle_bdf, p.d)
SELECT q.request_id, q.cle_bdf, q.date_consultation, ls.ls AS date_surveillance
FROM req_acc q
JOIN last_s ls ON ls.cle_bdf = q.cle_bdf AND ls.d = q.date_consultation
JOIN promo pr ON pr.cle_bdf = q.cle_bdf AND pr.i = q.date_consultation
WHERE NOT EXISTS (SELECT 1 FROM has_listing h WHERE h.cle_bdf = q.cle_bdf AND h.d = q.date_consultation)
