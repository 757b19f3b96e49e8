-- uses: lake
x AS (SELECT 1)
SELECT root, file_name, cle_bdf, date_inscription, type_incident, date_surveillance FROM ins
WHERE statut_ficp = 'INSCRIT' AND date_inscription IS NOT NULL
