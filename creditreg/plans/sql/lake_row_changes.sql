-- uses: lake
roots AS (SELECT min(root) AS a, max(root) AS b FROM lakes),
versions AS (
  SELECT area, file_name, list_sort(list(DISTINCT md5(content)) FILTER (root = a)) AS va,
    list_sort(list(DISTINCT md5(content)) FILTER (root = b)) AS vb
  FROM lake_files, roots WHERE root IN (a, b) GROUP BY ALL),
changed AS (
  SELECT area, file_name, CASE WHEN vb IS NULL THEN 'only_a' WHEN va IS NULL THEN 'only_b' ELSE 'different' END AS status
  FROM versions WHERE va IS DISTINCT FROM vb),
once AS (SELECT DISTINCT root, area, file_name, content, lines FROM readable),
counted AS (
  SELECT area, file_name, line, count(*) FILTER (root = a) AS n_a, count(*) FILTER (root = b) AS n_b
  FROM (SELECT root, area, file_name, unnest(list_slice(lines, 2, len(lines))) AS line FROM once), roots
  GROUP BY area, file_name, line)
SELECT c.area, c.file_name, c.status, r.line, coalesce(r.n_a, 0) AS n_a, coalesce(r.n_b, 0) AS n_b
FROM changed c LEFT JOIN (SELECT * FROM counted WHERE n_a <> n_b) r ON r.area = c.area AND r.file_name = c.file_name
