WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
a AS (SELECT MAX(date) AS as_of FROM s),
w AS (
  SELECT 'week' AS period, as_of - INTERVAL 6 DAY AS lo, as_of AS hi, as_of - INTERVAL 13 DAY AS plo, as_of - INTERVAL 7 DAY AS phi FROM a
  UNION ALL SELECT 'month', date_trunc('month', as_of), as_of, date_trunc('month', as_of) - INTERVAL 1 MONTH, date_trunc('month', as_of) - INTERVAL 1 DAY FROM a
  UNION ALL SELECT 'quarter', date_trunc('quarter', as_of), as_of, date_trunc('quarter', as_of) - INTERVAL 3 MONTH, date_trunc('quarter', as_of) - INTERVAL 1 DAY FROM a
  UNION ALL SELECT 'year', date_trunc('year', as_of), as_of, date_trunc('year', as_of) - INTERVAL 1 YEAR, date_trunc('year', as_of) - INTERVAL 1 DAY FROM a),
p AS (SELECT DISTINCT pc_number FROM s),
t AS (
  SELECT p.pc_number, w.period,
    COALESCE((SELECT SUM(net_sales) FROM s WHERE s.pc_number = p.pc_number AND s.date BETWEEN w.lo AND w.hi), 0) AS cur_net,
    COALESCE((SELECT SUM(net_sales) FROM s WHERE s.pc_number = p.pc_number AND s.date BETWEEN w.plo AND w.phi), 0) AS prev_net,
    COALESCE((SELECT SUM(guest_count) FROM s WHERE s.pc_number = p.pc_number AND s.date BETWEEN w.lo AND w.hi), 0) AS cur_g,
    COALESCE((SELECT SUM(guest_count) FROM s WHERE s.pc_number = p.pc_number AND s.date BETWEEN w.plo AND w.phi), 0) AS prev_g
  FROM p CROSS JOIN w)
SELECT pc_number, period,
  CASE WHEN prev_net > 0 THEN 100.0 * (CAST(cur_net AS DOUBLE) - CAST(prev_net AS DOUBLE)) / CAST(prev_net AS DOUBLE) END AS sales_change,
  CASE WHEN prev_g > 0 THEN 100.0 * (CAST(cur_g AS DOUBLE) - CAST(prev_g AS DOUBLE)) / CAST(prev_g AS DOUBLE) END AS guest_change
FROM t
