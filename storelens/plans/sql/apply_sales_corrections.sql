WITH f AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
l AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq DESC) = 1),
p AS (SELECT f.pc_number, f.date, l.net_sales FROM f JOIN l USING (pc_number, date) WHERE f.net_sales IS DISTINCT FROM l.net_sales)
SELECT f.pc_number, f.date, f.ingest_seq, CASE WHEN p.pc_number IS NOT NULL THEN p.net_sales ELSE f.net_sales END AS net_sales
FROM f LEFT JOIN p USING (pc_number, date)
