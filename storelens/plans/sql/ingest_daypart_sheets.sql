WITH f AS (SELECT file_id, CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS date
           FROM report_files WHERE contains(file_name, 'Sales by Daypart') AND NOT contains(file_name, '_copy')),
c AS (SELECT file_id, row, col, value, regexp_replace(value, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS v FROM sheet_cells JOIN f USING (file_id) WHERE sheet_idx = 0),
h AS (SELECT file_id, row AS hr, col AS lc FROM c WHERE row < 30 AND lower(v) = 'daypart'
      QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row, col) = 1),
b AS (SELECT c.file_id, c.col AS bc, regexp_extract(c.v, '^(\d{6})', 1) AS pc FROM c JOIN h USING (file_id)
      WHERE c.row = h.hr - 1 AND regexp_extract(c.v, '^(\d{6})', 1) IN (SELECT pc_number FROM store_master)),
l AS (SELECT c.file_id, c.row, c.value AS label FROM c JOIN h USING (file_id)
      WHERE c.row > h.hr AND c.col = h.lc AND c.v <> '' AND NOT starts_with(lower(c.v), 'total')),
g AS (SELECT l.file_id, l.row, l.label, b.pc, b.bc FROM l JOIN b USING (file_id))
SELECT g.file_id, g.pc AS pc_number, f.date, g.label AS daypart,
  CAST(CASE WHEN contains((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 0), '%') THEN TRY_CAST(regexp_replace((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 0), '[^0-9.\-]', '', 'g') AS DECIMAL(38,10)) / 100 ELSE TRY_CAST(regexp_replace((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 0), '[^0-9.\-]', '', 'g') AS DECIMAL(38,10)) END AS DECIMAL(18,2)) AS net_sales,
  CAST(CASE WHEN contains((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 1), '%') THEN TRY_CAST(regexp_replace((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 1), '[^0-9.\-]', '', 'g') AS DECIMAL(38,10)) / 100 ELSE TRY_CAST(regexp_replace((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 1), '[^0-9.\-]', '', 'g') AS DECIMAL(38,10)) END AS DECIMAL(18,6)) AS percent_sales,
  CAST(trunc(CASE WHEN contains((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 2), '%') THEN TRY_CAST(regexp_replace((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 2), '[^0-9.\-]', '', 'g') AS DECIMAL(38,10)) / 100 ELSE TRY_CAST(regexp_replace((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 2), '[^0-9.\-]', '', 'g') AS DECIMAL(38,10)) END) AS BIGINT) AS check_count,
  CAST(CASE WHEN contains((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 3), '%') THEN TRY_CAST(regexp_replace((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 3), '[^0-9.\-]', '', 'g') AS DECIMAL(38,10)) / 100 ELSE TRY_CAST(regexp_replace((SELECT value FROM c c2 WHERE c2.file_id = g.file_id AND c2.row = g.row AND c2.col = g.bc + 3), '[^0-9.\-]', '', 'g') AS DECIMAL(38,10)) END AS DECIMAL(18,6)) AS avg_check
FROM g JOIN f USING (file_id)
