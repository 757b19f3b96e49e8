-- uses: register
-- Every request with the incidents that had arrived by then, and with all of them.
seen AS (
  SELECT q.request_id, w.version, q.cle_bdf, q.date_consultation AS d, i.type_incident, i.date_incident
  FROM req_acc q CROSS JOIN (VALUES ('then'), ('now')) w(version)
  JOIN inc_acc i ON i.cle_bdf = q.cle_bdf AND (w.version = 'now' OR i.received_at <= q.received_at)),
seen_starts AS (
  SELECT x.*, CAST(x.s + sc.payment_delay AS DATE) AS due,
         lead(x.s) OVER (PARTITION BY request_id, version ORDER BY x.s) AS next_s
  FROM (SELECT DISTINCT request_id, version, cle_bdf, d, date_incident AS s FROM seen WHERE type_incident = 'PAIEMENT') x
  JOIN sched sc USING (cle_bdf)),
seen_first AS (
  SELECT request_id, version, d, min(s) AS s, arg_min(due, s) AS due
  FROM seen_starts WHERE next_s IS NULL OR next_s >= due GROUP BY ALL),
seen_listings AS (
  SELECT request_id, version, date_incident AS i, 1 AS is_direct, CAST(NULL AS DATE) AS s
  FROM seen WHERE type_incident = 'SURENDETTEMENT' AND date_incident <= d
  UNION ALL
  SELECT request_id, version, due, 0, s FROM seen_first f
  WHERE due < d AND NOT EXISTS (
    SELECT 1 FROM seen x WHERE x.request_id = f.request_id AND x.version = f.version
                           AND x.type_incident = 'SURENDETTEMENT' AND x.date_incident < f.due)),
best AS (
  SELECT request_id, version, max({'i': i, 'direct': is_direct, 's': s}) AS b FROM seen_listings GROUP BY ALL),
watched AS (
  SELECT request_id, version, max(date_incident) AS ls FROM seen
  WHERE type_incident = 'PAIEMENT' AND date_incident <= d GROUP BY ALL),
answers AS (
  SELECT q.request_id, w.version,
    CASE WHEN b IS NOT NULL THEN 'INSCRIT' WHEN ls IS NOT NULL THEN 'SURVEILLANCE' ELSE 'NON_INSCRIT' END AS statut,
    CASE WHEN b IS NOT NULL THEN b.s ELSE ls END AS surveillance, b.i AS inscription
  FROM req_acc q CROSS JOIN (VALUES ('then'), ('now')) w(version)
  LEFT JOIN best USING (request_id, version) LEFT JOIN watched USING (request_id, version))
SELECT q.request_id, q.cle_bdf, q.date_consultation,
  t.statut AS statut_then, t.surveillance AS surveillance_then, t.inscription AS inscription_then,
  n.statut AS statut_now, n.surveillance AS surveillance_now, n.inscription AS inscription_now
FROM req_acc q
JOIN answers t ON t.request_id = q.request_id AND t.version = 'then'
JOIN answers n ON n.request_id = q.request_id AND n.version = 'now'
WHERE (t.statut, t.surveillance, t.inscription) IS DISTINCT FROM (n.statut, n.surveillance, n.inscription)
