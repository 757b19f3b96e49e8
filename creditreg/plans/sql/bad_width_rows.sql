-- uses: lake
x AS (SELECT 1)
SELECT r.root, r.area, r.file_name, count(*) AS bad_rows
FROM recs r JOIN expected e USING (area)
WHERE len(r.fields) <> e.width
GROUP BY ALL
