-- uses: lake
x AS (SELECT 1)
SELECT root, file_name, cle_bdf, date_surveillance FROM ins
WHERE statut_ficp = 'SURVEILLANCE' AND date_surveillance IS NOT NULL
