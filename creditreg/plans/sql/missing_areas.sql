SELECT l.root, a.area
FROM lakes l, (VALUES ('consultation'), ('inscription'), ('radiation')) a(area)
WHERE NOT EXISTS (SELECT 1 FROM lake_files f WHERE f.root = l.root AND f.area = a.area)
