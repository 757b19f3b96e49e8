-- uses: register
g AS (
  SELECT cle_bdf, date_incident, type_incident, count(DISTINCT incident_id) AS n_incidents,
         list_sort(list(DISTINCT incident_id)) AS incident_ids
  FROM inc_acc GROUP BY ALL)
SELECT * FROM g WHERE n_incidents >= 2
