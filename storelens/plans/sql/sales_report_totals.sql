WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1)
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT pc_number) AS BIGINT) AS stores,
       MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(SUM(net_sales) AS DECIMAL(28,2)) AS net_sales,
       CAST(SUM(dd_adjusted_no_markup) AS DECIMAL(28,2)) AS adjusted_sales,
       CAST(SUM(pa_sales_tax) AS DECIMAL(28,2)) AS sales_tax,
       CAST(SUM(cash_in) AS DECIMAL(28,2)) AS cash_in,
       CAST(SUM(paid_out) AS DECIMAL(28,2)) AS paid_out
FROM s
