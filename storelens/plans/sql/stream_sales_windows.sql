WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
d AS (SELECT pc_number, date, SUM(net_sales) AS v FROM s GROUP BY pc_number, date),
sp AS (SELECT pc_number, MIN(date) AS lo, MAX(date) AS hi FROM d GROUP BY pc_number),
g AS (SELECT sp.pc_number, CAST(x.day AS DATE) AS day FROM sp, generate_series(sp.lo, sp.hi, INTERVAL 1 DAY) AS x(day))
SELECT g.pc_number, g.day,
  CAST(COALESCE((SELECT v FROM d WHERE d.pc_number = g.pc_number AND d.date = g.day), 0) AS DECIMAL(28,2)) AS day_net,
  CAST(COALESCE((SELECT SUM(v) FROM d WHERE d.pc_number = g.pc_number AND d.date BETWEEN g.day - INTERVAL 6 DAY AND g.day), 0) AS DECIMAL(28,2)) AS week_net
FROM g
