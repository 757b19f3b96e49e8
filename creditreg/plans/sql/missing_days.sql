-- uses: lake
span AS (SELECT root, area, min(file_date) AS first_date, max(file_date) AS last_date FROM inv GROUP BY ALL),
cal AS (SELECT root, area, first_date, last_date, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS d
        FROM span),
miss AS (SELECT c.* FROM cal c WHERE NOT EXISTS (
           SELECT 1 FROM inv i WHERE i.root = c.root AND i.area = c.area AND i.file_date = c.d))
SELECT root, area, first_date, last_date, count(*) AS n_missing, list_slice(list_sort(list(d)), 1, 20) AS preview
FROM miss GROUP BY root, area, first_date, last_date
