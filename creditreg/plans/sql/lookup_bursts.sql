-- uses: register
x AS (SELECT 1)
SELECT cle_bdf, date_consultation, count(*) AS n_requests
FROM req_acc GROUP BY ALL HAVING count(*) >= 5
