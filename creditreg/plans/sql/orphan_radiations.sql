-- uses: lake
x AS (SELECT 1)
SELECT root, file_name, cle_bdf, date_inscription, date_radiation, type_incident FROM rad r
WHERE NOT EXISTS (SELECT 1 FROM ins i WHERE i.root = r.root AND i.cle_bdf = r.cle_bdf AND i.statut_ficp = 'INSCRIT')
