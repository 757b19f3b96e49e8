-- uses: register
l AS (SELECT date_incident, CAST(CAST(timezone('UTC', received_at) AS DATE) - date_incident AS INTEGER) AS lag_days
      FROM inc_acc)
SELECT date_incident, count(*) AS n_incidents, count(*) FILTER (WHERE lag_days > 1) AS n_late,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY date_incident
