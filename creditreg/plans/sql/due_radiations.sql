-- uses: lake
x AS (SELECT 1)
SELECT h.root, h.cle_bdf, h.date_inscription, DATE '2025-03-15' AS date_radiation, h.type_incident
FROM ins h JOIN lake_sched sc USING (root, cle_bdf)
WHERE h.file_date < DATE '2025-03-15' AND h.statut_ficp = 'INSCRIT' AND h.date_inscription < DATE '2025-03-15'
  AND sc.will_radiate AND h.date_inscription + sc.radiation_delay = DATE '2025-03-15'
