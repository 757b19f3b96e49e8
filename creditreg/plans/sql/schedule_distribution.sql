-- uses: register
dom AS (
  SELECT 'payment_delay' AS measure, CAST(v AS INTEGER) AS value FROM range(31, 38) t(v)
  UNION ALL SELECT 'radiation_delay', CAST(v AS INTEGER) FROM range(18, 25) t(v)
  UNION ALL SELECT 'will_radiate', CAST(v AS INTEGER) FROM range(0, 2) t(v)),
long AS (
  SELECT 'payment_delay' AS measure, payment_delay AS value FROM sched
  UNION ALL SELECT 'radiation_delay', radiation_delay FROM sched
  UNION ALL SELECT 'will_radiate', CAST(draw / 10000.0 < radiation_share AS INTEGER) FROM sched),
c AS (SELECT measure, value, count(*) AS n FROM long GROUP BY ALL)
SELECT d.measure, d.value, coalesce(c.n, 0) AS n_keys, coalesce(c.n, 0) / (SELECT count(*) FROM sched) AS share
FROM dom d LEFT JOIN c USING (measure, value)
