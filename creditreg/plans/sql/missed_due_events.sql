-- uses: lake
x AS (SELECT 1)
SELECT e.root, e.kind, e.cle_bdf, e.event_date AS due_date, e.date_ref FROM expected_events e
WHERE NOT EXISTS (SELECT 1 FROM inv i WHERE i.root = e.root AND i.area = e.area AND i.file_date = e.event_date)
