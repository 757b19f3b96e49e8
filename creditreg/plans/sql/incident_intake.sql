WITH once AS (SELECT DISTINCT incident_id, cle_bdf, date_incident, type_incident, received_at FROM incidents),
c AS (
  SELECT *,
    coalesce(regexp_full_match(regexp_replace(cle_bdf, '^[ \t]+|[ \t]+$', '', 'g'), '[A-Za-z]{8}[0-9]{5}'), false) AS key_ok,
    coalesce(upper(trim(type_incident, ' ')) IN ('PAIEMENT', 'SURENDETTEMENT'), false) AS type_ok
  FROM once),
r AS (
  SELECT *, CASE WHEN NOT key_ok THEN 'bad_key' WHEN date_incident IS NULL THEN 'bad_date'
                 WHEN NOT type_ok THEN 'bad_type' END AS reason
  FROM c)
SELECT incident_id,
  CASE WHEN reason IS NULL THEN upper(regexp_replace(cle_bdf, '^[ \t]+|[ \t]+$', '', 'g')) ELSE cle_bdf END AS cle_bdf,
  date_incident,
  CASE WHEN reason IS NULL THEN upper(trim(type_incident, ' ')) ELSE type_incident END AS type_incident,
  received_at,
  CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
  reason
FROM r
