WITH b AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM sales_day)
SELECT CAST(g.d AS DATE) AS date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
WHERE CAST(g.d AS DATE) NOT IN (SELECT date FROM sales_day)
