WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1)
SELECT pc_number, CAST(AVG(COALESCE(avg_check, 0)) AS DOUBLE) AS avg_check,
       CAST(SUM(COALESCE(net_sales, 0)) AS DECIMAL(28,2)) AS net_sales,
       CAST(SUM(COALESCE(guest_count, 0)) AS BIGINT) AS guests,
       CAST(SUM(COALESCE(dd_discount, 0)) AS DECIMAL(28,2)) AS discount,
       CAST(SUM(COALESCE(void_amount, 0)) AS DECIMAL(28,2)) AS void_amount,
       CAST(SUM(COALESCE(refund, 0)) AS DECIMAL(28,2)) AS refund,
       CAST(SUM(COALESCE(dd_adjusted_no_markup, 0)) AS DECIMAL(28,2)) AS adjusted_sales
FROM s GROUP BY pc_number
