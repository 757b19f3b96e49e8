-- uses: lake
v AS (
  SELECT 'payment_without_surveillance' AS rule, root, 'inscription' AS area, file_name, cle_bdf FROM ins i
  WHERE statut_ficp = 'INSCRIT' AND type_incident = 'PAIEMENT'
    AND NOT EXISTS (SELECT 1 FROM ins s WHERE s.root = i.root AND s.cle_bdf = i.cle_bdf
                    AND s.statut_ficp = 'SURVEILLANCE')
  UNION ALL
  SELECT 'payment_delay_violations', root, 'inscription', file_name, cle_bdf FROM ins i
  WHERE statut_ficp = 'INSCRIT' AND type_incident = 'PAIEMENT' AND date_inscription IS NOT NULL
    AND EXISTS (SELECT 1 FROM ins s WHERE s.root = i.root AND s.cle_bdf = i.cle_bdf
                AND s.statut_ficp = 'SURVEILLANCE' AND s.date_surveillance IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM ins s WHERE s.root = i.root AND s.cle_bdf = i.cle_bdf
                    AND s.statut_ficp = 'SURVEILLANCE' AND s.date_surveillance IS NOT NULL
                    AND i.date_inscription - s.date_surveillance BETWEEN 31 AND 37)
  UNION ALL
  SELECT 'surveillance_type_violations', root, 'inscription', file_name, cle_bdf FROM ins
  WHERE statut_ficp = 'SURVEILLANCE' AND type_incident IS DISTINCT FROM 'PAIEMENT'
  UNION ALL
  SELECT 'radiation_order_violations', root, 'radiation', file_name, cle_bdf FROM rad
  WHERE date_radiation <= date_inscription
  UNION ALL
  SELECT 'orphan_radiations', root, 'radiation', file_name, cle_bdf FROM rad r
  WHERE NOT EXISTS (SELECT 1 FROM ins i WHERE i.root = r.root AND i.cle_bdf = r.cle_bdf AND i.statut_ficp = 'INSCRIT')
  UNION ALL
  SELECT 'radiation_date_mismatches', root, 'radiation', file_name, cle_bdf FROM rad r
  WHERE EXISTS (SELECT 1 FROM ins i WHERE i.root = r.root AND i.cle_bdf = r.cle_bdf AND i.statut_ficp = 'INSCRIT')
    AND NOT EXISTS (SELECT 1 FROM ins i WHERE i.root = r.root AND i.cle_bdf = r.cle_bdf
                    AND i.statut_ficp = 'INSCRIT' AND i.date_inscription = r.date_inscription)
  UNION ALL
  SELECT 'consultation_future_dates', root, 'consultation', file_name, cle_bdf FROM cons
  WHERE (date_surveillance IS NOT NULL AND date_surveillance > date_consultation)
     OR (date_inscription IS NOT NULL AND date_inscription > date_consultation)
  UNION ALL
  SELECT 'consultation_status_violations', root, 'consultation', file_name, cle_bdf FROM cons
  WHERE (statut_ficp = 'SURVEILLANCE' AND (date_surveillance IS NULL OR date_inscription IS NOT NULL))
     OR (statut_ficp = 'INSCRIT' AND date_inscription IS NULL)
  UNION ALL
  SELECT 'malformed_date', root, area, file_name, fields[1] FROM typed
  WHERE (area = 'inscription' AND ((fields[2] = 'SURVEILLANCE' AND (raw_surveillance IS NULL
                                     OR try_strptime(raw_surveillance, '%Y-%m-%d') IS NULL))
                                 OR (fields[2] = 'INSCRIT' AND (raw_inscription IS NULL
                                     OR try_strptime(raw_inscription, '%Y-%m-%d') IS NULL))))
     OR (area = 'radiation' AND (raw_inscription IS NULL OR try_strptime(raw_inscription, '%Y-%m-%d') IS NULL
                                 OR raw_radiation IS NULL OR try_strptime(raw_radiation, '%Y-%m-%d') IS NULL))
     OR (area = 'consultation' AND (raw_consultation IS NULL OR try_strptime(raw_consultation, '%Y-%m-%d') IS NULL
                                    OR (raw_surveillance IS NOT NULL AND try_strptime(raw_surveillance, '%Y-%m-%d') IS NULL)
                                    OR (raw_inscription IS NOT NULL AND try_strptime(raw_inscription, '%Y-%m-%d') IS NULL))))
SELECT * FROM v
