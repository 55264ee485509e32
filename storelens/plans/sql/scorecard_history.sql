WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
l AS (SELECT * FROM labor_lines QUALIFY row_number() OVER (PARTITION BY pc_number, date, labor_position ORDER BY ingest_seq) = 1),
c AS (SELECT file_id, day, CAST(regexp_extract(COALESCE(store, ''), '^([0-9]+)', 1) AS BIGINT) AS store_pc, time_measure, CAST(trunc(total_cars) AS BIGINT) AS total_cars, CAST(trunc(menu_all) AS BIGINT) AS menu_all, CAST(trunc(greet_all) AS BIGINT) AS greet_all, CAST(trunc(service) AS BIGINT) AS service, CAST(trunc(lane_queue) AS BIGINT) AS lane_queue, CAST(trunc(lane_total) AS BIGINT) AS lane_total FROM drive_thru_times WHERE regexp_extract(COALESCE(store, ''), '^([0-9]+)', 1) <> '' AND time_measure IS NOT NULL),
k AS (SELECT day AS date, CAST(store_pc AS VARCHAR) AS pc_number, total_cars, service FROM c QUALIFY row_number() OVER (PARTITION BY day, store_pc, time_measure ORDER BY file_id, total_cars NULLS FIRST, menu_all NULLS FIRST, greet_all NULLS FIRST, service NULLS FIRST, lane_queue NULLS FIRST, lane_total NULLS FIRST) = 1),
a AS (SELECT CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS as_of FROM s),
w AS (
  SELECT as_of, 'week' AS period, as_of - INTERVAL 6 DAY AS lo, as_of - INTERVAL 13 DAY AS plo, as_of - INTERVAL 7 DAY AS phi FROM a
  UNION ALL SELECT as_of, 'month', date_trunc('month', as_of), date_trunc('month', as_of) - INTERVAL 1 MONTH, date_trunc('month', as_of) - INTERVAL 1 DAY FROM a
  UNION ALL SELECT as_of, 'quarter', date_trunc('quarter', as_of), date_trunc('quarter', as_of) - INTERVAL 3 MONTH, date_trunc('quarter', as_of) - INTERVAL 1 DAY FROM a
  UNION ALL SELECT as_of, 'year', date_trunc('year', as_of), date_trunc('year', as_of) - INTERVAL 1 YEAR, date_trunc('year', as_of) - INTERVAL 1 DAY FROM a),
p AS (SELECT DISTINCT pc_number FROM s),
cur AS (SELECT pc_number, as_of, period, SUM(net_sales) AS net, SUM(guest_count) AS g, SUM(void_qty) AS void_qty, SUM(refund) AS refund FROM s JOIN w ON s.date BETWEEN lo AND as_of GROUP BY ALL),
prev AS (SELECT pc_number, as_of, period, SUM(net_sales) AS pnet, SUM(guest_count) AS pg FROM s JOIN w ON s.date BETWEEN plo AND phi GROUP BY ALL),
pay AS (SELECT pc_number, as_of, period, SUM(total_pay) AS pay FROM l JOIN w ON l.date BETWEEN lo AND as_of GROUP BY ALL),
t AS (SELECT pc_number, as_of, period, SUM(total_cars) AS cars, SUM(service * total_cars) AS waited, COUNT(*) AS n FROM k JOIN w ON k.date BETWEEN lo AND as_of GROUP BY ALL)
SELECT p.pc_number, w.as_of, w.period, CAST(net AS DECIMAL(28,2)) AS net_sales,
  CASE WHEN pnet > 0 THEN 100.0 * (CAST(COALESCE(net, 0) AS DOUBLE) - CAST(pnet AS DOUBLE)) / CAST(pnet AS DOUBLE) END AS sales_change,
  CASE WHEN pg > 0 THEN 100.0 * (CAST(COALESCE(g, 0) AS DOUBLE) - CAST(pg AS DOUBLE)) / CAST(pg AS DOUBLE) END AS guest_change,
  CASE WHEN net > 0 THEN 100.0 * CAST(pay AS DOUBLE) / CAST(net AS DOUBLE) END AS labor_pct,
  CAST(void_qty AS BIGINT) AS void_qty, CAST(refund AS DECIMAL(28,2)) AS refund,
  CASE WHEN n > 0 THEN CAST(COALESCE(cars, 0) AS BIGINT) END AS cars,
  CASE WHEN cars > 0 THEN CAST(COALESCE(waited, 0) AS DOUBLE) / cars END AS service
FROM p CROSS JOIN w LEFT JOIN cur USING (pc_number, as_of, period) LEFT JOIN prev USING (pc_number, as_of, period)
LEFT JOIN pay USING (pc_number, as_of, period) LEFT JOIN t USING (pc_number, as_of, period)
