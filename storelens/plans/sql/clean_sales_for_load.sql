SELECT ingest_seq, pc_number, date, store, COALESCE(net_sales, 0) AS net_sales,
  COALESCE(ABS(gift_card_sales), 0) AS gift_card_sales, COALESCE(guest_count, 0) AS guest_count,
  COALESCE(paid_in, 0) AS paid_in, COALESCE(paid_out, 0) AS paid_out
FROM sales_day
WHERE NOT COALESCE(trim(store) IN ('', '0'), false) AND NOT COALESCE(trim(pc_number) IN ('', '0'), false)
