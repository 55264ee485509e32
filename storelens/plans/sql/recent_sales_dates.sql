SELECT DISTINCT date FROM sales_day ORDER BY date DESC LIMIT 7
