SELECT ingest_seq, pc_number, date,
  CASE WHEN date >= (SELECT MIN(date) + INTERVAL 30 DAY FROM sales_day) AND gift_card_sales < 0 THEN ABS(gift_card_sales) ELSE gift_card_sales END AS gift_card_sales
FROM sales_day
