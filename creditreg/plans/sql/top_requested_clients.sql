-- uses: register
c AS (SELECT cle_bdf, count(*) AS n_requests FROM req_acc GROUP BY cle_bdf),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, cle_bdf ASC) AS INTEGER) AS rank, cle_bdf, n_requests
      FROM c)
SELECT * FROM r WHERE rank <= 100
