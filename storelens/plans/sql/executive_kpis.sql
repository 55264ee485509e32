WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1)
SELECT CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(28,2)) AS total_net_sales,
       CAST(COALESCE(SUM(guest_count), 0) AS BIGINT) AS total_guests,
       CAST(AVG(avg_check) AS DOUBLE) AS avg_check,
       CAST(COALESCE(SUM(dd_discount), 0) AS DECIMAL(28,2)) AS total_discount
FROM s
