WITH
inc_once AS (SELECT DISTINCT * FROM incidents),
inc_checked AS (
  SELECT *,
    regexp_full_match(regexp_replace(cle_bdf, '^[ \t]+|[ \t]+$', '', 'g'), '[A-Za-z]{8}[0-9]{5}') AS key_ok,
    upper(regexp_replace(cle_bdf, '^[ \t]+|[ \t]+$', '', 'g')) AS norm_key,
    upper(trim(type_incident, ' ')) AS norm_type
  FROM inc_once),
inc_acc AS (
  SELECT incident_id, norm_key AS cle_bdf, date_incident, norm_type AS type_incident, received_at
  FROM inc_checked
  WHERE coalesce(key_ok, false) AND date_incident IS NOT NULL
    AND coalesce(norm_type IN ('PAIEMENT', 'SURENDETTEMENT'), false)),
req_once AS (SELECT DISTINCT * FROM requests),
req_acc AS (
  SELECT request_id, upper(regexp_replace(cle_bdf, '^[ \t]+|[ \t]+$', '', 'g')) AS cle_bdf, date_consultation,
         received_at
  FROM req_once
  WHERE coalesce(regexp_full_match(regexp_replace(cle_bdf, '^[ \t]+|[ \t]+$', '', 'g'), '[A-Za-z]{8}[0-9]{5}'),
                 false)
    AND date_consultation IS NOT NULL),
rules AS (SELECT * FROM rule_sets WHERE rule_set = 'reference'),
-- H(x) mod m folded over four 32-bit chunks of the big-endian hex digest
sched_keys AS (SELECT DISTINCT cle_bdf FROM inc_acc),
sched AS (
  SELECT k.cle_bdf,
    CAST(r.payment_delay_min + ((((((('0x' || substr(md5('pay:' || k.cle_bdf), 1, 8))::BIGINT % (r.payment_delay_max - r.payment_delay_min + 1)) * 4294967296
        + ('0x' || substr(md5('pay:' || k.cle_bdf), 9, 8))::BIGINT) % (r.payment_delay_max - r.payment_delay_min + 1)) * 4294967296
        + ('0x' || substr(md5('pay:' || k.cle_bdf), 17, 8))::BIGINT) % (r.payment_delay_max - r.payment_delay_min + 1)) * 4294967296
        + ('0x' || substr(md5('pay:' || k.cle_bdf), 25, 8))::BIGINT) % (r.payment_delay_max - r.payment_delay_min + 1) AS INTEGER) AS payment_delay,
    CAST(((((((('0x' || substr(md5('radp:' || k.cle_bdf), 1, 8))::BIGINT % 10000) * 4294967296
        + ('0x' || substr(md5('radp:' || k.cle_bdf), 9, 8))::BIGINT) % 10000) * 4294967296
        + ('0x' || substr(md5('radp:' || k.cle_bdf), 17, 8))::BIGINT) % 10000) * 4294967296
        + ('0x' || substr(md5('radp:' || k.cle_bdf), 25, 8))::BIGINT) % 10000 AS INTEGER) AS draw,
    CAST(r.radiation_delay_min + ((((((('0x' || substr(md5('radd:' || k.cle_bdf), 1, 8))::BIGINT % (r.radiation_delay_max - r.radiation_delay_min + 1)) * 4294967296
        + ('0x' || substr(md5('radd:' || k.cle_bdf), 9, 8))::BIGINT) % (r.radiation_delay_max - r.radiation_delay_min + 1)) * 4294967296
        + ('0x' || substr(md5('radd:' || k.cle_bdf), 17, 8))::BIGINT) % (r.radiation_delay_max - r.radiation_delay_min + 1)) * 4294967296
        + ('0x' || substr(md5('radd:' || k.cle_bdf), 25, 8))::BIGINT) % (r.radiation_delay_max - r.radiation_delay_min + 1) AS INTEGER) AS radiation_delay,
    r.radiation_share
  FROM sched_keys k, rules r),
surv AS (SELECT cle_bdf, date_incident AS s FROM inc_acc WHERE type_incident = 'PAIEMENT'),
direct AS (SELECT cle_bdf, date_incident AS i FROM inc_acc WHERE type_incident = 'SURENDETTEMENT'),
starts AS (
  SELECT d.cle_bdf, d.s, CAST(d.s + sc.payment_delay AS DATE) AS due,
         lead(d.s) OVER (PARTITION BY d.cle_bdf ORDER BY d.s) AS next_s
  FROM (SELECT DISTINCT cle_bdf, s FROM surv) d JOIN sched sc USING (cle_bdf)),
first_cand AS (
  SELECT cle_bdf, arg_min(s, s) AS s, arg_min(due, s) AS due
  FROM starts WHERE next_s IS NULL OR next_s >= due GROUP BY cle_bdf),
promo AS (
  SELECT f.cle_bdf, f.s, f.due AS i FROM first_cand f
  WHERE NOT EXISTS (SELECT 1 FROM direct d WHERE d.cle_bdf = f.cle_bdf AND d.i < f.due)),
listings AS (
  SELECT cle_bdf, i, 'SURENDETTEMENT' AS type_incident, CAST(NULL AS DATE) AS s, 1 AS is_direct FROM direct
  UNION ALL
  SELECT cle_bdf, i, 'PAIEMENT', s, 0 FROM promo),
rads AS (
  SELECT l.cle_bdf, l.i, CAST(l.i + sc.radiation_delay AS DATE) AS r, l.type_incident
  FROM listings l JOIN sched sc USING (cle_bdf)
  WHERE sc.draw / 10000.0 < sc.radiation_share)
