WITH s AS (SELECT * FROM subcategory_sales QUALIFY row_number() OVER (PARTITION BY pc_number, date, subcategory ORDER BY ingest_seq) = 1),
p AS (SELECT subcategory, CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(28,2)) AS net_sales,
             CAST(COALESCE(SUM(qty_sold), 0) AS BIGINT) AS qty_sold FROM s GROUP BY subcategory)
SELECT subcategory, net_sales, qty_sold,
       CASE WHEN SUM(net_sales) OVER () <> 0 THEN CAST(net_sales AS DOUBLE) / CAST(SUM(net_sales) OVER () AS DOUBLE) END AS share
FROM p
