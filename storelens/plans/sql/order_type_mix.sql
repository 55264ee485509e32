WITH s AS (SELECT * FROM order_type_sales QUALIFY row_number() OVER (PARTITION BY pc_number, date, order_type ORDER BY ingest_seq) = 1),
p AS (SELECT order_type, CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(28,2)) AS net_sales,
             CAST(COALESCE(SUM(guests), 0) AS BIGINT) AS guests FROM s GROUP BY order_type)
SELECT order_type, net_sales, guests,
       CASE WHEN SUM(guests) OVER () <> 0 THEN CAST(guests AS DOUBLE) / CAST(SUM(guests) OVER () AS DOUBLE) END AS guest_share
FROM p
