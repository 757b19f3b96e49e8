-- uses: lake
h AS (
  SELECT r.root, r.area, r.file_name, r.lines[1] AS header,
    list_transform(
      CASE WHEN r.lines[1] = '' THEN []::VARCHAR[]
           ELSE regexp_extract_all(r.lines[1], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
      lambda x: CASE WHEN len(x) >= 2 AND x[1] = '"' AND x[-1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
    ) AS got, e.cols
  FROM readable r LEFT JOIN expected e USING (area))
SELECT root, area, file_name, header FROM h WHERE cols IS NULL OR got <> cols
