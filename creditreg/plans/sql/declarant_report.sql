-- uses: register
c AS (
  SELECT i.*, CASE WHEN NOT coalesce(key_ok, false) THEN 'bad_key' WHEN date_incident IS NULL THEN 'bad_date'
                   WHEN NOT coalesce(norm_type IN ('PAIEMENT', 'SURENDETTEMENT'), false) THEN 'bad_type' END AS reason,
    CAST(timezone('UTC', received_at) AS DATE) - date_incident > 1 AS late,
    (SELECT count(*) FROM incidents r WHERE r.incident_id = i.incident_id) AS copies,
    (SELECT count(*) FROM inc_acc a WHERE a.cle_bdf = i.norm_key AND a.date_incident = i.date_incident
                                      AND a.type_incident = i.norm_type) AS alike
  FROM inc_checked i)
SELECT declarant, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_incidents,
  count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
  count(*) FILTER (WHERE reason = 'bad_key') AS n_bad_key,
  count(*) FILTER (WHERE reason = 'bad_date') AS n_bad_date,
  count(*) FILTER (WHERE reason = 'bad_type') AS n_bad_type,
  count(*) FILTER (WHERE reason IS NULL AND late) AS n_late,
  count(*) FILTER (WHERE reason IS NULL AND alike > 1) AS n_repeated,
  count(*) FILTER (WHERE reason IS NULL) / count(*) AS share_accepted
FROM c GROUP BY declarant
