WITH f AS (SELECT file_id, CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS date
           FROM report_files WHERE contains(file_name, 'Sales Mix Detail') AND NOT contains(file_name, '_copy')),
c AS (SELECT file_id, row, col, value, regexp_replace(value, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS v FROM sheet_cells JOIN f USING (file_id) WHERE sheet_idx = 0),
sc AS (SELECT file_id, col, regexp_extract(v, '^(\d{6})', 1) AS pc FROM c
       WHERE row = 1 AND regexp_extract(v, '^(\d{6})', 1) IN (SELECT pc_number FROM store_master)),
m AS (SELECT file_id, row, CASE
        WHEN starts_with(lower(v), 'net sales') THEN 'net_sales'
        WHEN starts_with(lower(v), 'brand gross sales') THEN 'gross_sales'
        WHEN starts_with(lower(v), 'dd adjusted reportable sales') THEN 'dd_adjusted_no_markup'
        WHEN starts_with(lower(v), 'sales tax') THEN 'pa_sales_tax'
        WHEN starts_with(lower(v), 'discounts') THEN 'dd_discount'
        WHEN starts_with(lower(v), 'guest count') THEN 'guest_count'
        WHEN starts_with(lower(v), 'avg check') THEN 'avg_check'
        WHEN starts_with(lower(v), 'gift card sales') THEN 'gift_card_sales'
        WHEN starts_with(lower(v), 'void amount') THEN 'void_amount'
        WHEN starts_with(lower(v), 'refunds') THEN 'refund'
        WHEN starts_with(lower(v), 'void transactions') THEN 'void_qty'
        WHEN starts_with(lower(v), 'cash in') THEN 'cash_in'
        WHEN starts_with(lower(v), 'paid in') THEN 'paid_in'
        WHEN starts_with(lower(v), 'paid out') THEN 'paid_out' END AS metric
      FROM c WHERE col = 0),
x AS (SELECT c.file_id, sc.pc, m.metric, c.row, TRY_CAST(regexp_replace(c.v, '[$,]', '', 'g') AS DECIMAL(38,10)) AS n
      FROM c JOIN sc USING (file_id, col) JOIN m USING (file_id, row) WHERE m.metric IS NOT NULL),
y AS (SELECT * FROM x WHERE n IS NOT NULL QUALIFY row_number() OVER (PARTITION BY file_id, pc, metric ORDER BY row DESC) = 1),
p AS (SELECT DISTINCT file_id, pc FROM sc)
SELECT p.file_id, p.pc AS pc_number, f.date,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'gross_sales') AS DECIMAL(18,2)) AS gross_sales,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'net_sales') AS DECIMAL(18,2)) AS net_sales,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'dd_adjusted_no_markup') AS DECIMAL(18,2)) AS dd_adjusted_no_markup,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'pa_sales_tax') AS DECIMAL(18,2)) AS pa_sales_tax,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'dd_discount') AS DECIMAL(18,2)) AS dd_discount,
  CAST(trunc((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'guest_count')) AS BIGINT) AS guest_count,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'avg_check') AS DECIMAL(18,6)) AS avg_check,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'gift_card_sales') AS DECIMAL(18,2)) AS gift_card_sales,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'void_amount') AS DECIMAL(18,2)) AS void_amount,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'refund') AS DECIMAL(18,2)) AS refund,
  CAST(trunc((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'void_qty')) AS BIGINT) AS void_qty,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'cash_in') AS DECIMAL(18,2)) AS cash_in,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'paid_in') AS DECIMAL(18,2)) AS paid_in,
  CAST((SELECT n FROM y WHERE y.file_id = p.file_id AND y.pc = p.pc AND metric = 'paid_out') AS DECIMAL(18,2)) AS paid_out
FROM p JOIN f USING (file_id)
