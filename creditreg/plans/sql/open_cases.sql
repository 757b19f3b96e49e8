-- uses: register
x AS (SELECT 1)
SELECT incident_id, cle_bdf,
  CASE WHEN type_incident = 'PAIEMENT' THEN 'SURVEILLANCE' ELSE 'INSCRIT' END AS statut_ficp,
  type_incident,
  CASE WHEN type_incident = 'PAIEMENT' THEN date_incident END AS date_surveillance,
  CASE WHEN type_incident = 'SURENDETTEMENT' THEN date_incident END AS date_inscription
FROM inc_acc
