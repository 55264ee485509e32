WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
p AS (SELECT pc_number, CAST(COALESCE(SUM(guest_count), 0) AS BIGINT) AS guests,
             CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(28,2)) AS net_sales FROM s GROUP BY pc_number)
SELECT pc_number, guests, net_sales,
       CASE WHEN SUM(net_sales) OVER () <> 0 THEN CAST(net_sales AS DOUBLE) / CAST(SUM(net_sales) OVER () AS DOUBLE) END AS share
FROM p
