-- uses: lake
x AS (SELECT 1)
SELECT root, file_name, cle_bdf, date_consultation, statut_ficp, date_surveillance, date_inscription FROM cons
WHERE (date_surveillance IS NOT NULL AND date_surveillance > date_consultation)
   OR (date_inscription IS NOT NULL AND date_inscription > date_consultation)
