-- uses: lake
s AS (SELECT root, fields[1] AS cle_bdf, file_date, area FROM recs
      WHERE area IN ('inscription', 'consultation') AND line <> '')
SELECT root, cle_bdf, min(file_date) AS first_seen,
       arg_min(area, (file_date, CASE WHEN area = 'inscription' THEN 0 ELSE 1 END)) AS first_area
FROM s GROUP BY root, cle_bdf
