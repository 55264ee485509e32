WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
l AS (SELECT * FROM labor_lines QUALIFY row_number() OVER (PARTITION BY pc_number, date, labor_position ORDER BY ingest_seq) = 1),
a AS (SELECT MAX(date) AS as_of FROM s),
w AS (
  SELECT 'week' AS period, as_of - INTERVAL 6 DAY AS lo, as_of AS hi FROM a
  UNION ALL SELECT 'month', date_trunc('month', as_of), as_of FROM a
  UNION ALL SELECT 'quarter', date_trunc('quarter', as_of), as_of FROM a
  UNION ALL SELECT 'year', date_trunc('year', as_of), as_of FROM a),
p AS (SELECT DISTINCT pc_number FROM s),
t AS (
  SELECT p.pc_number, w.period,
    (SELECT SUM(total_pay) FROM l WHERE l.pc_number = p.pc_number AND l.date BETWEEN w.lo AND w.hi) AS pay,
    (SELECT SUM(net_sales) FROM s WHERE s.pc_number = p.pc_number AND s.date BETWEEN w.lo AND w.hi) AS net
  FROM p CROSS JOIN w)
SELECT pc_number, period, CASE WHEN net > 0 THEN 100.0 * CAST(pay AS DOUBLE) / CAST(net AS DOUBLE) END AS labor_pct FROM t
