-- uses: lake
x AS (SELECT 1)
SELECT root, cle_bdf, max(date_surveillance) AS date_surveillance, count(*) AS n_surveillances FROM ins
WHERE statut_ficp = 'SURVEILLANCE' AND date_surveillance IS NOT NULL GROUP BY root, cle_bdf
