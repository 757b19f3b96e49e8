-- uses: lake
s AS (SELECT root, fields[1] AS cle_bdf, file_date FROM recs
      WHERE area IN ('inscription', 'consultation') AND line <> ''),
fs AS (SELECT root, cle_bdf, min(file_date) AS first_seen FROM s GROUP BY ALL),
n AS (SELECT root, first_seen AS day, count(*) AS c FROM fs GROUP BY ALL),
span AS (SELECT root, min(day) AS lo, max(day) AS hi FROM n GROUP BY root),
cal AS (SELECT root, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT c.root, c.day, CAST(coalesce(n.c, 0) AS BIGINT) AS new_clients,
       CAST(sum(coalesce(n.c, 0)) OVER (PARTITION BY c.root ORDER BY c.day) AS BIGINT) AS known_clients
FROM cal c LEFT JOIN n USING (root, day)
