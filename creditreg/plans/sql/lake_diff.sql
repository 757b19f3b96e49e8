WITH a AS (SELECT (SELECT min(root) FROM lakes) AS r),
b AS (SELECT (SELECT max(root) FROM lakes) AS r),
va AS (SELECT area, file_name, list_sort(list(DISTINCT md5(content))) AS v FROM lake_files
       WHERE root = (SELECT r FROM a) GROUP BY ALL),
vb AS (SELECT area, file_name, list_sort(list(DISTINCT md5(content))) AS v FROM lake_files
       WHERE root = (SELECT r FROM b) GROUP BY ALL)
SELECT coalesce(va.area, vb.area) AS area, coalesce(va.file_name, vb.file_name) AS file_name,
  CASE WHEN vb.v IS NULL THEN 'only_a' WHEN va.v IS NULL THEN 'only_b' ELSE 'different' END AS status
FROM va FULL JOIN vb ON va.area = vb.area AND va.file_name = vb.file_name
WHERE va.v IS NULL OR vb.v IS NULL OR va.v <> vb.v
