SELECT 'sales_day' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, MIN(date) AS first_date, MAX(date) AS last_date, CAST(COUNT(DISTINCT date) AS BIGINT) AS dates, CAST(COUNT(DISTINCT pc_number) AS BIGINT) AS stores FROM sales_day
UNION ALL SELECT 'daypart_sales', COUNT(*), MIN(date), MAX(date), COUNT(DISTINCT date), COUNT(DISTINCT pc_number) FROM daypart_sales
UNION ALL SELECT 'tender_lines', COUNT(*), MIN(date), MAX(date), COUNT(DISTINCT date), COUNT(DISTINCT pc_number) FROM tender_lines
UNION ALL SELECT 'labor_lines', COUNT(*), MIN(date), MAX(date), COUNT(DISTINCT date), COUNT(DISTINCT pc_number) FROM labor_lines
UNION ALL SELECT 'order_type_sales', COUNT(*), MIN(date), MAX(date), COUNT(DISTINCT date), COUNT(DISTINCT pc_number) FROM order_type_sales
UNION ALL SELECT 'subcategory_sales', COUNT(*), MIN(date), MAX(date), COUNT(DISTINCT date), COUNT(DISTINCT pc_number) FROM subcategory_sales
UNION ALL SELECT 'guest_reviews', COUNT(*), MIN(report_date), MAX(report_date), COUNT(DISTINCT report_date), COUNT(DISTINCT pc_number) FROM guest_reviews
