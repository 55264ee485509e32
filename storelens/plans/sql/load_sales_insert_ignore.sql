SELECT ingest_seq, pc_number, date, store, net_sales, guest_count, gift_card_sales FROM sales_day
QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1
