-- uses: lake
per_area AS (
  SELECT root, area, count(*) AS n_files, sum(data_rows) AS n_rows, min(file_date) AS first_date,
         max(file_date) AS last_date
  FROM inv GROUP BY root, area),
roots AS (SELECT DISTINCT root FROM lake_files)
SELECT root, area, n_files, CAST(n_rows AS BIGINT) AS n_rows, first_date, last_date FROM per_area
UNION ALL
SELECT r.root, NULL, coalesce(sum(p.n_files), 0), CAST(coalesce(sum(p.n_rows), 0) AS BIGINT), min(p.first_date),
       max(p.last_date)
FROM roots r LEFT JOIN per_area p USING (root) GROUP BY r.root
