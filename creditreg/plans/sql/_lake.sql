WITH
f AS (
  SELECT root, area, file_name, content,
    CASE WHEN suffix(file_name, '.csv') AND regexp_full_match(substr(file_name, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) END AS file_date,
    octet_length(content) AS size_bytes,
    try(decode(content)) AS text
  FROM lake_files),
dated AS (SELECT * FROM f WHERE file_date IS NOT NULL),
readable AS (
  SELECT root, area, file_name, file_date, content, size_bytes,
    CASE WHEN regexp_matches(text, '[\r\n]$') THEN list_slice(parts, 1, len(parts) - 1) ELSE parts END AS lines
  FROM (SELECT *, string_split_regex(text, '\r\n|\r|\n') AS parts FROM dated
        WHERE size_bytes > 0 AND text IS NOT NULL)),
recs AS (
  SELECT root, area, file_name, file_date, line,
    list_transform(
      CASE WHEN line = '' THEN []::VARCHAR[] ELSE regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
      lambda x: CASE WHEN len(x) >= 2 AND x[1] = '"' AND x[-1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
    ) AS fields
  FROM (SELECT *, unnest(list_slice(lines, 2, len(lines))) AS line FROM readable)),
expected AS (
  SELECT area, list(column_name ORDER BY position) AS cols, count(*) AS width
  FROM (SELECT DISTINCT area, position, column_name FROM area_columns) GROUP BY area),
typed AS (
  SELECT r.root, r.area, r.file_name, r.file_date, r.fields,
    nullif(r.fields[1], '') AS cle_bdf,
    CASE r.area WHEN 'inscription' THEN nullif(r.fields[2], '') WHEN 'consultation' THEN nullif(r.fields[3], '') END
      AS statut_ficp,
    CASE r.area WHEN 'inscription' THEN nullif(r.fields[3], '') WHEN 'radiation' THEN nullif(r.fields[4], '') END
      AS type_incident,
    CASE r.area WHEN 'consultation' THEN nullif(r.fields[2], '') END AS raw_consultation,
    CASE r.area WHEN 'inscription' THEN nullif(r.fields[4], '') WHEN 'consultation' THEN nullif(r.fields[4], '') END
      AS raw_surveillance,
    CASE r.area WHEN 'inscription' THEN nullif(r.fields[5], '') WHEN 'consultation' THEN nullif(r.fields[5], '')
                WHEN 'radiation' THEN nullif(r.fields[2], '') END AS raw_inscription,
    CASE r.area WHEN 'radiation' THEN nullif(r.fields[3], '') END AS raw_radiation
  FROM recs r JOIN expected e USING (area)
  WHERE r.line <> '' AND len(r.fields) = e.width),
parsed AS (
  SELECT *,
    CAST(try_strptime(raw_consultation, '%Y-%m-%d') AS DATE) AS date_consultation,
    CAST(try_strptime(raw_surveillance, '%Y-%m-%d') AS DATE) AS date_surveillance,
    CAST(try_strptime(raw_inscription, '%Y-%m-%d') AS DATE) AS date_inscription,
    CAST(try_strptime(raw_radiation, '%Y-%m-%d') AS DATE) AS date_radiation
  FROM typed),
rows_ok AS (
  SELECT root, area, file_name, file_date, cle_bdf, statut_ficp, type_incident, date_consultation,
         date_surveillance, date_inscription, date_radiation
  FROM parsed
  WHERE (raw_consultation IS NULL OR date_consultation IS NOT NULL)
    AND (raw_surveillance IS NULL OR date_surveillance IS NOT NULL)
    AND (raw_inscription IS NULL OR date_inscription IS NOT NULL)
    AND (raw_radiation IS NULL OR date_radiation IS NOT NULL)),
ins AS (SELECT * FROM rows_ok WHERE area = 'inscription'),
rad AS (SELECT * FROM rows_ok WHERE area = 'radiation'),
cons AS (SELECT * FROM rows_ok WHERE area = 'consultation'),
inv AS (
  SELECT root, area, file_name, file_date, CAST(greatest(len(lines) - 1, 0) AS BIGINT) AS data_rows,
         md5(content) AS md5, greatest(len(lines) - 1, 0) = 0 AS is_empty, CAST(size_bytes AS BIGINT) AS size_bytes
  FROM readable),
-- Per-lake schedule: H(x) mod m folded over four 32-bit chunks of the hex digest,
-- the digest read big-endian or, for 'little' rule sets, with its bytes reversed.
root_rules AS (SELECT l.root, r.* FROM lakes l JOIN rule_sets r USING (rule_set)),
lake_hex AS (
  SELECT k.root, k.cle_bdf, rr.payment_delay_min, rr.payment_delay_max, rr.radiation_delay_min,
         rr.radiation_delay_max, rr.radiation_share,
    CASE WHEN rr.byte_order = 'little' THEN substr(md5('pay:' || k.cle_bdf), 31, 2)||substr(md5('pay:' || k.cle_bdf), 29, 2)||substr(md5('pay:' || k.cle_bdf), 27, 2)||substr(md5('pay:' || k.cle_bdf), 25, 2)||substr(md5('pay:' || k.cle_bdf), 23, 2)||substr(md5('pay:' || k.cle_bdf), 21, 2)||substr(md5('pay:' || k.cle_bdf), 19, 2)||substr(md5('pay:' || k.cle_bdf), 17, 2)||substr(md5('pay:' || k.cle_bdf), 15, 2)||substr(md5('pay:' || k.cle_bdf), 13, 2)||substr(md5('pay:' || k.cle_bdf), 11, 2)||substr(md5('pay:' || k.cle_bdf), 9, 2)||substr(md5('pay:' || k.cle_bdf), 7, 2)||substr(md5('pay:' || k.cle_bdf), 5, 2)||substr(md5('pay:' || k.cle_bdf), 3, 2)||substr(md5('pay:' || k.cle_bdf), 1, 2) ELSE md5('pay:' || k.cle_bdf) END AS hp,
    CASE WHEN rr.byte_order = 'little' THEN substr(md5('radp:' || k.cle_bdf), 31, 2)||substr(md5('radp:' || k.cle_bdf), 29, 2)||substr(md5('radp:' || k.cle_bdf), 27, 2)||substr(md5('radp:' || k.cle_bdf), 25, 2)||substr(md5('radp:' || k.cle_bdf), 23, 2)||substr(md5('radp:' || k.cle_bdf), 21, 2)||substr(md5('radp:' || k.cle_bdf), 19, 2)||substr(md5('radp:' || k.cle_bdf), 17, 2)||substr(md5('radp:' || k.cle_bdf), 15, 2)||substr(md5('radp:' || k.cle_bdf), 13, 2)||substr(md5('radp:' || k.cle_bdf), 11, 2)||substr(md5('radp:' || k.cle_bdf), 9, 2)||substr(md5('radp:' || k.cle_bdf), 7, 2)||substr(md5('radp:' || k.cle_bdf), 5, 2)||substr(md5('radp:' || k.cle_bdf), 3, 2)||substr(md5('radp:' || k.cle_bdf), 1, 2) ELSE md5('radp:' || k.cle_bdf) END AS hd,
    CASE WHEN rr.byte_order = 'little' THEN substr(md5('radd:' || k.cle_bdf), 31, 2)||substr(md5('radd:' || k.cle_bdf), 29, 2)||substr(md5('radd:' || k.cle_bdf), 27, 2)||substr(md5('radd:' || k.cle_bdf), 25, 2)||substr(md5('radd:' || k.cle_bdf), 23, 2)||substr(md5('radd:' || k.cle_bdf), 21, 2)||substr(md5('radd:' || k.cle_bdf), 19, 2)||substr(md5('radd:' || k.cle_bdf), 17, 2)||substr(md5('radd:' || k.cle_bdf), 15, 2)||substr(md5('radd:' || k.cle_bdf), 13, 2)||substr(md5('radd:' || k.cle_bdf), 11, 2)||substr(md5('radd:' || k.cle_bdf), 9, 2)||substr(md5('radd:' || k.cle_bdf), 7, 2)||substr(md5('radd:' || k.cle_bdf), 5, 2)||substr(md5('radd:' || k.cle_bdf), 3, 2)||substr(md5('radd:' || k.cle_bdf), 1, 2) ELSE md5('radd:' || k.cle_bdf) END AS hr
  FROM (SELECT DISTINCT root, cle_bdf FROM ins) k JOIN root_rules rr USING (root)),
lake_sched AS (
  SELECT root, cle_bdf,
    CAST(payment_delay_min + ((((((((((('0x' || substr(hp, 1, 8))::BIGINT % (payment_delay_max - payment_delay_min + 1))) * 4294967296 + ('0x' || substr(hp, 9, 8))::BIGINT) % (payment_delay_max - payment_delay_min + 1))) * 4294967296 + ('0x' || substr(hp, 17, 8))::BIGINT) % (payment_delay_max - payment_delay_min + 1))) * 4294967296 + ('0x' || substr(hp, 25, 8))::BIGINT) % (payment_delay_max - payment_delay_min + 1)) AS INTEGER) AS payment_delay,
    ((((((((((('0x' || substr(hd, 1, 8))::BIGINT % 10000)) * 4294967296 + ('0x' || substr(hd, 9, 8))::BIGINT) % 10000)) * 4294967296 + ('0x' || substr(hd, 17, 8))::BIGINT) % 10000)) * 4294967296 + ('0x' || substr(hd, 25, 8))::BIGINT) % 10000) / 10000.0 < radiation_share AS will_radiate,
    CAST(radiation_delay_min + ((((((((((('0x' || substr(hr, 1, 8))::BIGINT % (radiation_delay_max - radiation_delay_min + 1))) * 4294967296 + ('0x' || substr(hr, 9, 8))::BIGINT) % (radiation_delay_max - radiation_delay_min + 1))) * 4294967296 + ('0x' || substr(hr, 17, 8))::BIGINT) % (radiation_delay_max - radiation_delay_min + 1))) * 4294967296 + ('0x' || substr(hr, 25, 8))::BIGINT) % (radiation_delay_max - radiation_delay_min + 1)) AS INTEGER) AS radiation_delay
  FROM lake_hex),
lsurv AS (SELECT root, cle_bdf, date_surveillance AS s FROM ins
          WHERE statut_ficp = 'SURVEILLANCE' AND date_surveillance IS NOT NULL),
ldirect AS (SELECT root, cle_bdf, date_inscription AS i FROM ins
            WHERE statut_ficp = 'INSCRIT' AND type_incident = 'SURENDETTEMENT' AND date_inscription IS NOT NULL),
lstarts AS (
  SELECT d.root, d.cle_bdf, d.s, CAST(d.s + sc.payment_delay AS DATE) AS due,
         lead(d.s) OVER (PARTITION BY d.root, d.cle_bdf ORDER BY d.s) AS next_s
  FROM (SELECT DISTINCT root, cle_bdf, s FROM lsurv) d JOIN lake_sched sc USING (root, cle_bdf)),
lfirst AS (SELECT root, cle_bdf, min(s) AS s, arg_min(due, s) AS due FROM lstarts
           WHERE next_s IS NULL OR next_s >= due GROUP BY root, cle_bdf),
lpromo AS (SELECT f.* FROM lfirst f WHERE NOT EXISTS (
             SELECT 1 FROM ldirect d WHERE d.root = f.root AND d.cle_bdf = f.cle_bdf AND d.i < f.due)),
llist AS (SELECT root, cle_bdf, i FROM ldirect UNION ALL SELECT root, cle_bdf, due FROM lpromo),
lrad AS (SELECT l.root, l.cle_bdf, CAST(l.i + sc.radiation_delay AS DATE) AS r, l.i
         FROM llist l JOIN lake_sched sc USING (root, cle_bdf) WHERE sc.will_radiate),
lspan AS (SELECT root, min(file_date) AS lo, max(file_date) AS hi FROM inv GROUP BY root),
expected_events AS (
  SELECT p.root, 'promotion' AS kind, 'inscription' AS area, p.cle_bdf, p.due AS event_date, p.s AS date_ref
  FROM lpromo p JOIN lspan USING (root) WHERE p.due BETWEEN lo AND hi
  UNION ALL
  SELECT r.root, 'radiation', 'radiation', r.cle_bdf, r.r, r.i FROM lrad r JOIN lspan USING (root)
  WHERE r.r BETWEEN lo AND hi)
