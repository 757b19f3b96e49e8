-- uses: lake
x AS (SELECT 1)
SELECT root, md5, count(*) AS n_files, bool_and(is_empty) AS header_only,
       list_sort(list(area || '/' || file_name)) AS files
FROM inv GROUP BY root, md5 HAVING count(*) > 1
