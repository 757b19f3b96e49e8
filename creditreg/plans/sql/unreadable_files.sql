-- uses: lake
x AS (SELECT 1)
SELECT root, area, file_name, CASE WHEN size_bytes = 0 THEN 'empty' ELSE 'invalid_utf8' END AS reason
FROM dated WHERE size_bytes = 0 OR text IS NULL
