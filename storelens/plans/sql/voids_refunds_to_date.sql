WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
a AS (SELECT MAX(date) AS as_of FROM s),
w AS (
  SELECT 'week' AS period, as_of - INTERVAL 6 DAY AS lo, as_of AS hi FROM a
  UNION ALL SELECT 'month', date_trunc('month', as_of), as_of FROM a
  UNION ALL SELECT 'quarter', date_trunc('quarter', as_of), as_of FROM a
  UNION ALL SELECT 'year', date_trunc('year', as_of), as_of FROM a),
p AS (SELECT DISTINCT pc_number FROM s)
SELECT p.pc_number, w.period,
  CAST((SELECT SUM(void_qty) FROM s WHERE s.pc_number = p.pc_number AND s.date BETWEEN w.lo AND w.hi) AS BIGINT) AS void_qty,
  CAST((SELECT SUM(refund) FROM s WHERE s.pc_number = p.pc_number AND s.date BETWEEN w.lo AND w.hi) AS DECIMAL(28,2)) AS refund
FROM p CROSS JOIN w
