-- Tender rows from 'Tender Type' pivots read by their header row (row 1):
-- 'GL Description' is the label column, header cells with a known six-digit
-- store number are store columns; zero or unparsable amounts are skipped.
WITH files AS (
    SELECT file_id, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2}) to \d{4}-\d{2}-\d{2}', 1) AS DATE) AS date
    FROM report_files
    WHERE contains(file_name, 'Tender Type') AND NOT contains(file_name, '_copy')
),
dated AS (SELECT * FROM files WHERE date IS NOT NULL),
c AS (
    SELECT file_id, row, col, min(value) AS value
    FROM sheet_cells
    WHERE sheet_idx = 0 AND file_id IN (SELECT file_id FROM dated)
    GROUP BY file_id, sheet_idx, row, col
),
label_col AS (
    SELECT file_id, min(col) AS label_col FROM c WHERE row = 1 AND value = 'GL Description' GROUP BY file_id
),
store_cols AS (
    SELECT file_id, col, regexp_extract(value, '(\d{6})', 1) AS pc_number
    FROM c
    WHERE row = 1 AND value NOT IN ('Sales Mix Tran Type', 'GL Description', 'Total')
      AND regexp_extract(value, '(\d{6})', 1) IN (SELECT pc_number FROM store_master WHERE pc_number IS NOT NULL)
),
body AS (SELECT c.* , l.label_col FROM c JOIN label_col l USING (file_id) WHERE c.row > 1),
labels AS (
    SELECT file_id, row, regexp_replace(value, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS label
    FROM body WHERE col = label_col
),
kept AS (
    SELECT * FROM labels WHERE label <> '' AND lower(label) NOT IN ('total', 'grand total')
),
vals AS (
    SELECT b.file_id, b.row, s.pc_number,
           TRY_CAST(regexp_replace(b.value, '[^\d.\-]', '', 'g') AS DECIMAL(18,2)) AS detail_amount
    FROM body b JOIN store_cols s ON s.file_id = b.file_id AND s.col = b.col
)
SELECT v.file_id, v.row, v.pc_number, d.date,
       regexp_replace(replace(replace(k.label, 'Credit Card - ', ''), 'Delivery: ', ''),
                      '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS tender_type,
       v.detail_amount
FROM vals v
JOIN kept k ON k.file_id = v.file_id AND k.row = v.row
JOIN dated d ON d.file_id = v.file_id
WHERE v.detail_amount IS NOT NULL AND v.detail_amount <> 0
