WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1)
SELECT date, pc_number, CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(28,2)) AS net_sales
FROM s GROUP BY date, pc_number
