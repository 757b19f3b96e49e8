-- uses: lake
hist AS (SELECT * FROM ins WHERE file_date < DATE '2025-03-15'),
latest AS (SELECT root, cle_bdf, max(date_surveillance) AS s FROM hist
           WHERE statut_ficp = 'SURVEILLANCE' AND date_surveillance IS NOT NULL GROUP BY root, cle_bdf)
SELECT l.root, l.cle_bdf, 'INSCRIT' AS statut_ficp, 'PAIEMENT' AS type_incident, l.s AS date_surveillance,
       DATE '2025-03-15' AS date_inscription
FROM latest l JOIN lake_sched sc USING (root, cle_bdf)
WHERE l.s + sc.payment_delay = DATE '2025-03-15'
  AND NOT EXISTS (SELECT 1 FROM hist h WHERE h.root = l.root AND h.cle_bdf = l.cle_bdf
                  AND h.statut_ficp = 'INSCRIT' AND h.date_inscription <= DATE '2025-03-15')
