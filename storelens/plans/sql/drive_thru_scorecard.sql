WITH c AS (SELECT file_id, day, CAST(regexp_extract(COALESCE(store, ''), '^([0-9]+)', 1) AS BIGINT) AS store_pc, time_measure, CAST(trunc(total_cars) AS BIGINT) AS total_cars, CAST(trunc(menu_all) AS BIGINT) AS menu_all, CAST(trunc(greet_all) AS BIGINT) AS greet_all, CAST(trunc(service) AS BIGINT) AS service, CAST(trunc(lane_queue) AS BIGINT) AS lane_queue, CAST(trunc(lane_total) AS BIGINT) AS lane_total FROM drive_thru_times WHERE regexp_extract(COALESCE(store, ''), '^([0-9]+)', 1) <> '' AND time_measure IS NOT NULL),
k AS (SELECT day, store_pc, time_measure, total_cars, menu_all, greet_all, service, lane_queue, lane_total FROM c QUALIFY row_number() OVER (PARTITION BY day, store_pc, time_measure ORDER BY file_id, total_cars NULLS FIRST, menu_all NULLS FIRST, greet_all NULLS FIRST, service NULLS FIRST, lane_queue NULLS FIRST, lane_total NULLS FIRST) = 1),
a AS (SELECT MAX(day) AS as_of FROM k),
w AS (
  SELECT 'week' AS period, as_of - INTERVAL 6 DAY AS lo, as_of AS hi, as_of - INTERVAL 13 DAY AS plo, as_of - INTERVAL 7 DAY AS phi FROM a
  UNION ALL SELECT 'month', date_trunc('month', as_of), as_of, date_trunc('month', as_of) - INTERVAL 1 MONTH, date_trunc('month', as_of) - INTERVAL 1 DAY FROM a
  UNION ALL SELECT 'quarter', date_trunc('quarter', as_of), as_of, date_trunc('quarter', as_of) - INTERVAL 3 MONTH, date_trunc('quarter', as_of) - INTERVAL 1 DAY FROM a
  UNION ALL SELECT 'year', date_trunc('year', as_of), as_of, date_trunc('year', as_of) - INTERVAL 1 YEAR, date_trunc('year', as_of) - INTERVAL 1 DAY FROM a),
p AS (SELECT DISTINCT store_pc FROM k),
t AS (
  SELECT p.store_pc, w.period,
    CAST(COALESCE(SUM(k.total_cars) FILTER (WHERE k.day BETWEEN w.lo AND w.hi), 0) AS BIGINT) AS cars,
    CAST(COALESCE(SUM(k.total_cars) FILTER (WHERE k.day BETWEEN w.plo AND w.phi), 0) AS BIGINT) AS prev_cars,
    SUM(k.total_cars) FILTER (WHERE k.day BETWEEN w.lo AND w.hi) AS w_cur,
    SUM(k.total_cars) FILTER (WHERE k.day BETWEEN w.plo AND w.phi) AS w_prev,
    COALESCE(SUM(k.service * k.total_cars) FILTER (WHERE k.day BETWEEN w.lo AND w.hi), 0) AS s_cur,
    COALESCE(SUM(k.service * k.total_cars) FILTER (WHERE k.day BETWEEN w.plo AND w.phi), 0) AS s_prev,
    COALESCE(SUM(k.lane_total * k.total_cars) FILTER (WHERE k.day BETWEEN w.lo AND w.hi), 0) AS l_cur,
    COALESCE(SUM(k.lane_total * k.total_cars) FILTER (WHERE k.day BETWEEN w.plo AND w.phi), 0) AS l_prev
  FROM p CROSS JOIN w LEFT JOIN k ON k.store_pc = p.store_pc
  GROUP BY p.store_pc, w.period),
m AS (SELECT store_pc, period, cars, prev_cars,
    CASE WHEN w_cur > 0 THEN CAST(s_cur AS DOUBLE) / w_cur END AS service,
    CASE WHEN w_prev > 0 THEN CAST(s_prev AS DOUBLE) / w_prev END AS prev_service,
    CASE WHEN w_cur > 0 THEN CAST(l_cur AS DOUBLE) / w_cur END AS lane_total,
    CASE WHEN w_prev > 0 THEN CAST(l_prev AS DOUBLE) / w_prev END AS prev_lane_total
  FROM t)
SELECT store_pc, period, cars, prev_cars,
  CASE WHEN prev_cars <> 0 THEN 100.0 * (CAST(cars AS DOUBLE) - prev_cars) / prev_cars END AS cars_change,
  service, prev_service, CASE WHEN prev_service <> 0 THEN 100.0 * (service - prev_service) / prev_service END AS service_change,
  lane_total, prev_lane_total, CASE WHEN prev_lane_total <> 0 THEN 100.0 * (lane_total - prev_lane_total) / prev_lane_total END AS lane_total_change
FROM m
