-- uses: lake
x AS (SELECT 1)
SELECT root, file_name, file_date, cle_bdf, statut_ficp, type_incident, date_consultation, date_surveillance,
       date_inscription, date_radiation
FROM ins
