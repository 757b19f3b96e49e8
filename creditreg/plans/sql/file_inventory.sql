-- uses: lake
x AS (SELECT 1)
SELECT * FROM inv
