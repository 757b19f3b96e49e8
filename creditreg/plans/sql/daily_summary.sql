-- uses: lake
x AS (SELECT 1)
SELECT root, file_date,
  CAST(sum(data_rows) FILTER (WHERE area = 'consultation') AS BIGINT) AS consultation_rows,
  CAST(sum(data_rows) FILTER (WHERE area = 'inscription') AS BIGINT) AS inscription_rows,
  CAST(sum(data_rows) FILTER (WHERE area = 'radiation') AS BIGINT) AS radiation_rows,
  CAST(sum(size_bytes) FILTER (WHERE area = 'consultation') AS BIGINT) AS consultation_bytes,
  CAST(sum(size_bytes) FILTER (WHERE area = 'inscription') AS BIGINT) AS inscription_bytes,
  CAST(sum(size_bytes) FILTER (WHERE area = 'radiation') AS BIGINT) AS radiation_bytes,
  CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
FROM inv GROUP BY root, file_date
