WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
w AS (SELECT CAST(unnest(generate_series(date_trunc('week', MIN(date)), CAST(MAX(date) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS start, MAX(date) AS hi FROM s)
SELECT pc_number, start, start + 27 AS "end", CAST(SUM(net_sales) AS DECIMAL(28,2)) AS net_sales, COUNT(*) AS days
FROM s JOIN w ON date BETWEEN start AND start + 27 WHERE start + 27 <= hi GROUP BY ALL
