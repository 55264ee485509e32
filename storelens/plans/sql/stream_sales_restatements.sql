SELECT ingest_seq, pc_number, date, net_sales, guest_count, received_at FROM sales_day
QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq DESC) = 1
