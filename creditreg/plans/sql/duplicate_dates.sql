-- uses: lake
x AS (SELECT 1)
SELECT root, area, file_date, count(*) AS n_files, list_sort(list(file_name)) AS file_names
FROM inv GROUP BY ALL HAVING count(*) > 1
