-- uses: lake
x AS (SELECT 1)
SELECT root, file_name, cle_bdf, date_consultation, statut_ficp, date_surveillance, date_inscription FROM cons
WHERE (statut_ficp = 'SURVEILLANCE' AND (date_surveillance IS NULL OR date_inscription IS NOT NULL))
   OR (statut_ficp = 'INSCRIT' AND date_inscription IS NULL)
