-- uses: lake
x AS (SELECT 1)
SELECT root, file_name, cle_bdf, statut_ficp, type_incident, date_surveillance, date_inscription FROM ins
WHERE statut_ficp = 'SURVEILLANCE' AND type_incident IS DISTINCT FROM 'PAIEMENT'
