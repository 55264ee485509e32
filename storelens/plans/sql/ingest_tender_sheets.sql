WITH f AS (SELECT file_id, CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS date
           FROM report_files WHERE contains(file_name, 'Tender Type') AND NOT contains(file_name, '_copy')),
c AS (SELECT file_id, row, col, value, regexp_replace(value, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS v FROM sheet_cells JOIN f USING (file_id) WHERE sheet_idx = 0),
sc AS (SELECT file_id, col, regexp_extract(v, '^(\d{6})', 1) AS pc FROM c
       WHERE row = 1 AND col >= 2 AND regexp_extract(v, '^(\d{6})', 1) IN (SELECT pc_number FROM store_master)),
lb AS (SELECT file_id, row, COALESCE(
         (SELECT value FROM c c1 WHERE c1.file_id = r.file_id AND c1.row = r.row AND c1.col = 1 AND c1.v <> ''),
         (SELECT value FROM c c0 WHERE c0.file_id = r.file_id AND c0.row = r.row AND c0.col = 0 AND c0.v <> '')) AS label
       FROM (SELECT DISTINCT file_id, row FROM c WHERE row >= 2) r),
x AS (SELECT c.file_id, c.row, sc.pc, lb.label, TRY_CAST(regexp_replace(c.v, '[$,]', '', 'g') AS DECIMAL(18,2)) AS amount
      FROM c JOIN sc USING (file_id, col) JOIN lb USING (file_id, row)
      WHERE c.row >= 2 AND c.v <> '' AND lb.label IS NOT NULL
        AND NOT starts_with(lower(regexp_replace(lb.label, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), 'total'))
SELECT x.file_id, x.row, x.pc AS pc_number, f.date,
  CASE WHEN contains(lower(label), 'credit card - amex') THEN 'Amex'
       WHEN contains(lower(label), 'credit card - discover') THEN 'Discover'
       WHEN contains(lower(label), 'credit card - mastercard') THEN 'Mastercard'
       WHEN contains(lower(label), 'credit card - visa') THEN 'Visa'
       WHEN contains(lower(label), 'visa - kiosk') THEN 'Visa-Kiosk'
       WHEN contains(lower(label), 'gift card redeem') THEN 'GC Redeem'
       WHEN contains(lower(label), 'clover go') THEN 'Clover Go'
       WHEN contains(lower(label), 'delivery: doordash') THEN 'Doordash'
       WHEN contains(lower(label), 'delivery: uber eats') THEN 'Uber Eats'
       WHEN contains(lower(label), 'grub hub') THEN 'Grub Hub'
       ELSE label END AS tender_type,
  amount AS detail_amount
FROM x JOIN f USING (file_id) WHERE amount IS NOT NULL AND amount <> 0
