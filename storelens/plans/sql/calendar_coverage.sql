WITH b AS (SELECT MAX(date) AS hi FROM sales_day),
days AS (SELECT CAST(g.d AS DATE) AS date FROM b, generate_series(b.hi - INTERVAL 6 DAY, b.hi, INTERVAL 1 DAY) AS g(d))
SELECT days.date, CAST(COUNT(DISTINCT s.pc_number) AS BIGINT) AS stores
FROM days LEFT JOIN sales_day s ON s.date = days.date GROUP BY days.date
