-- uses: lake
x AS (SELECT 1)
SELECT root, file_name, cle_bdf, statut_ficp, type_incident, date_surveillance, date_inscription FROM ins i
WHERE statut_ficp = 'INSCRIT' AND type_incident = 'PAIEMENT' AND date_inscription IS NOT NULL
  AND EXISTS (SELECT 1 FROM ins s WHERE s.root = i.root AND s.cle_bdf = i.cle_bdf AND s.statut_ficp = 'SURVEILLANCE'
              AND s.date_surveillance IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM ins s WHERE s.root = i.root AND s.cle_bdf = i.cle_bdf
                  AND s.statut_ficp = 'SURVEILLANCE' AND s.date_surveillance IS NOT NULL
                  AND i.date_inscription - s.date_surveillance BETWEEN 31 AND 37)
