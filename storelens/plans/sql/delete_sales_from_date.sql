SELECT ingest_seq, pc_number, date, net_sales FROM sales_day
WHERE date < (SELECT date_trunc('month', MAX(date)) FROM sales_day)
