-- uses: lake
x AS (SELECT 1)
SELECT root, file_name, cle_bdf, date_inscription, date_radiation, type_incident FROM rad
WHERE date_radiation <= date_inscription
