-- uses: lake
columns_of AS (SELECT DISTINCT area, position, column_name FROM area_columns),
v AS (
  SELECT t.root, t.area, c.position, nullif(t.fields[c.position], '') AS value
  FROM typed t JOIN columns_of c USING (area)),
figures AS (
  SELECT root, area, position, count(*) AS n_records, count(*) - count(value) AS n_empty,
    count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
    count(*) FILTER (WHERE value IS NOT NULL AND try_strptime(value, '%Y-%m-%d') IS NULL) AS not_dates
  FROM v GROUP BY ALL)
SELECT a.root, a.area, c.position, c.column_name, coalesce(n_records, 0) AS n_records, coalesce(n_empty, 0) AS n_empty,
  coalesce(n_distinct, 0) AS n_distinct, min_value, max_value,
  CASE WHEN c.column_name LIKE 'date\_%' ESCAPE '\' THEN coalesce(not_dates, 0) ELSE 0 END AS n_invalid
FROM (SELECT DISTINCT root, area FROM readable) a JOIN columns_of c USING (area)
LEFT JOIN figures f ON f.root = a.root AND f.area = a.area AND f.position = c.position
