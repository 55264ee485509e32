WITH c AS (SELECT file_id, day, CAST(regexp_extract(COALESCE(store, ''), '^([0-9]+)', 1) AS BIGINT) AS store_pc, time_measure, CAST(trunc(total_cars) AS BIGINT) AS total_cars, CAST(trunc(menu_all) AS BIGINT) AS menu_all, CAST(trunc(greet_all) AS BIGINT) AS greet_all, CAST(trunc(service) AS BIGINT) AS service, CAST(trunc(lane_queue) AS BIGINT) AS lane_queue, CAST(trunc(lane_total) AS BIGINT) AS lane_total FROM drive_thru_times WHERE regexp_extract(COALESCE(store, ''), '^([0-9]+)', 1) <> '' AND time_measure IS NOT NULL),
k AS (SELECT day, store_pc, time_measure, total_cars, menu_all, greet_all, service, lane_queue, lane_total FROM c QUALIFY row_number() OVER (PARTITION BY day, store_pc, time_measure ORDER BY file_id, total_cars NULLS FIRST, menu_all NULLS FIRST, greet_all NULLS FIRST, service NULLS FIRST, lane_queue NULLS FIRST, lane_total NULLS FIRST) = 1)
SELECT time_measure, CAST(COALESCE(SUM(total_cars), 0) AS BIGINT) AS total_cars,
  CASE WHEN SUM(total_cars) > 0 THEN CAST(COALESCE(SUM(menu_all * total_cars), 0) AS DOUBLE) / SUM(total_cars) END AS menu_all,
  CASE WHEN SUM(total_cars) > 0 THEN CAST(COALESCE(SUM(greet_all * total_cars), 0) AS DOUBLE) / SUM(total_cars) END AS greet_all,
  CASE WHEN SUM(total_cars) > 0 THEN CAST(COALESCE(SUM(service * total_cars), 0) AS DOUBLE) / SUM(total_cars) END AS service,
  CASE WHEN SUM(total_cars) > 0 THEN CAST(COALESCE(SUM(lane_queue * total_cars), 0) AS DOUBLE) / SUM(total_cars) END AS lane_queue,
  CASE WHEN SUM(total_cars) > 0 THEN CAST(COALESCE(SUM(lane_total * total_cars), 0) AS DOUBLE) / SUM(total_cars) END AS lane_total
FROM k GROUP BY time_measure
