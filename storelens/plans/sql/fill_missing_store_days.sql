WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
b AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM s),
days AS (SELECT CAST(g.d AS DATE) AS date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)),
grid AS (SELECT p.pc_number, days.date FROM (SELECT DISTINCT pc_number FROM s) p CROSS JOIN days)
SELECT grid.pc_number, grid.date,
       CASE WHEN s.pc_number IS NULL THEN 0 ELSE s.net_sales END AS net_sales,
       CASE WHEN s.pc_number IS NULL THEN 0 ELSE s.guest_count END AS guest_count,
       CASE WHEN s.pc_number IS NULL THEN 0 ELSE s.cash_in END AS cash_in,
       s.pc_number IS NULL AS filled
FROM grid LEFT JOIN s ON s.pc_number = grid.pc_number AND s.date = grid.date
