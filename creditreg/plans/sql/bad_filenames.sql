-- uses: lake
x AS (SELECT 1)
SELECT root, area, file_name FROM f WHERE suffix(file_name, '.csv') AND file_date IS NULL
