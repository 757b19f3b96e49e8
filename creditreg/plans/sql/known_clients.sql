-- uses: lake
x AS (SELECT 1)
SELECT DISTINCT root, fields[1] AS cle_bdf FROM recs
WHERE area IN ('inscription', 'consultation') AND line <> '' AND file_date < DATE '2025-03-15'
