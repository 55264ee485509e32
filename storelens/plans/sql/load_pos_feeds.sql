SELECT 'sales_day' AS feed, f.file_id, COUNT(*) AS received, COUNT(*) FILTER (f.ingest_seq = i.ingest_seq) AS inserted,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND f.gross_sales IS NOT DISTINCT FROM i.gross_sales AND f.net_sales IS NOT DISTINCT FROM i.net_sales AND f.dd_adjusted_no_markup IS NOT DISTINCT FROM i.dd_adjusted_no_markup AND f.pa_sales_tax IS NOT DISTINCT FROM i.pa_sales_tax AND f.dd_discount IS NOT DISTINCT FROM i.dd_discount AND f.guest_count IS NOT DISTINCT FROM i.guest_count AND f.avg_check IS NOT DISTINCT FROM i.avg_check AND f.gift_card_sales IS NOT DISTINCT FROM i.gift_card_sales AND f.void_amount IS NOT DISTINCT FROM i.void_amount AND f.refund IS NOT DISTINCT FROM i.refund AND f.void_qty IS NOT DISTINCT FROM i.void_qty AND f.cash_in IS NOT DISTINCT FROM i.cash_in AND f.paid_in IS NOT DISTINCT FROM i.paid_in AND f.paid_out IS NOT DISTINCT FROM i.paid_out) AS repeated,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND NOT (f.gross_sales IS NOT DISTINCT FROM i.gross_sales AND f.net_sales IS NOT DISTINCT FROM i.net_sales AND f.dd_adjusted_no_markup IS NOT DISTINCT FROM i.dd_adjusted_no_markup AND f.pa_sales_tax IS NOT DISTINCT FROM i.pa_sales_tax AND f.dd_discount IS NOT DISTINCT FROM i.dd_discount AND f.guest_count IS NOT DISTINCT FROM i.guest_count AND f.avg_check IS NOT DISTINCT FROM i.avg_check AND f.gift_card_sales IS NOT DISTINCT FROM i.gift_card_sales AND f.void_amount IS NOT DISTINCT FROM i.void_amount AND f.refund IS NOT DISTINCT FROM i.refund AND f.void_qty IS NOT DISTINCT FROM i.void_qty AND f.cash_in IS NOT DISTINCT FROM i.cash_in AND f.paid_in IS NOT DISTINCT FROM i.paid_in AND f.paid_out IS NOT DISTINCT FROM i.paid_out)) AS conflicting
FROM sales_day f JOIN (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1) i ON f.pc_number = i.pc_number AND f.date = i.date
GROUP BY f.file_id
UNION ALL
SELECT 'daypart_sales' AS feed, f.file_id, COUNT(*) AS received, COUNT(*) FILTER (f.ingest_seq = i.ingest_seq) AS inserted,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND f.net_sales IS NOT DISTINCT FROM i.net_sales AND f.percent_sales IS NOT DISTINCT FROM i.percent_sales AND f.check_count IS NOT DISTINCT FROM i.check_count AND f.avg_check IS NOT DISTINCT FROM i.avg_check) AS repeated,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND NOT (f.net_sales IS NOT DISTINCT FROM i.net_sales AND f.percent_sales IS NOT DISTINCT FROM i.percent_sales AND f.check_count IS NOT DISTINCT FROM i.check_count AND f.avg_check IS NOT DISTINCT FROM i.avg_check)) AS conflicting
FROM daypart_sales f JOIN (SELECT * FROM daypart_sales QUALIFY row_number() OVER (PARTITION BY pc_number, date, daypart ORDER BY ingest_seq) = 1) i ON f.pc_number = i.pc_number AND f.date = i.date AND f.daypart = i.daypart
GROUP BY f.file_id
UNION ALL
SELECT 'tender_lines' AS feed, f.file_id, COUNT(*) AS received, COUNT(*) FILTER (f.ingest_seq = i.ingest_seq) AS inserted,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND f.detail_amount IS NOT DISTINCT FROM i.detail_amount) AS repeated,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND NOT (f.detail_amount IS NOT DISTINCT FROM i.detail_amount)) AS conflicting
FROM tender_lines f JOIN (SELECT * FROM tender_lines QUALIFY row_number() OVER (PARTITION BY pc_number, date, tender_type ORDER BY ingest_seq) = 1) i ON f.pc_number = i.pc_number AND f.date = i.date AND f.tender_type = i.tender_type
GROUP BY f.file_id
UNION ALL
SELECT 'labor_lines' AS feed, f.file_id, COUNT(*) AS received, COUNT(*) FILTER (f.ingest_seq = i.ingest_seq) AS inserted,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND f.reg_hours IS NOT DISTINCT FROM i.reg_hours AND f.ot_hours IS NOT DISTINCT FROM i.ot_hours AND f.total_hours IS NOT DISTINCT FROM i.total_hours AND f.reg_pay IS NOT DISTINCT FROM i.reg_pay AND f.ot_pay IS NOT DISTINCT FROM i.ot_pay AND f.total_pay IS NOT DISTINCT FROM i.total_pay AND f.percent_labor IS NOT DISTINCT FROM i.percent_labor) AS repeated,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND NOT (f.reg_hours IS NOT DISTINCT FROM i.reg_hours AND f.ot_hours IS NOT DISTINCT FROM i.ot_hours AND f.total_hours IS NOT DISTINCT FROM i.total_hours AND f.reg_pay IS NOT DISTINCT FROM i.reg_pay AND f.ot_pay IS NOT DISTINCT FROM i.ot_pay AND f.total_pay IS NOT DISTINCT FROM i.total_pay AND f.percent_labor IS NOT DISTINCT FROM i.percent_labor)) AS conflicting
FROM labor_lines f JOIN (SELECT * FROM labor_lines QUALIFY row_number() OVER (PARTITION BY pc_number, date, labor_position ORDER BY ingest_seq) = 1) i ON f.pc_number = i.pc_number AND f.date = i.date AND f.labor_position = i.labor_position
GROUP BY f.file_id
UNION ALL
SELECT 'order_type_sales' AS feed, f.file_id, COUNT(*) AS received, COUNT(*) FILTER (f.ingest_seq = i.ingest_seq) AS inserted,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND f.net_sales IS NOT DISTINCT FROM i.net_sales AND f.percent_sales IS NOT DISTINCT FROM i.percent_sales AND f.guests IS NOT DISTINCT FROM i.guests AND f.percent_guest IS NOT DISTINCT FROM i.percent_guest AND f.avg_check IS NOT DISTINCT FROM i.avg_check) AS repeated,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND NOT (f.net_sales IS NOT DISTINCT FROM i.net_sales AND f.percent_sales IS NOT DISTINCT FROM i.percent_sales AND f.guests IS NOT DISTINCT FROM i.guests AND f.percent_guest IS NOT DISTINCT FROM i.percent_guest AND f.avg_check IS NOT DISTINCT FROM i.avg_check)) AS conflicting
FROM order_type_sales f JOIN (SELECT * FROM order_type_sales QUALIFY row_number() OVER (PARTITION BY pc_number, date, order_type ORDER BY ingest_seq) = 1) i ON f.pc_number = i.pc_number AND f.date = i.date AND f.order_type = i.order_type
GROUP BY f.file_id
UNION ALL
SELECT 'subcategory_sales' AS feed, f.file_id, COUNT(*) AS received, COUNT(*) FILTER (f.ingest_seq = i.ingest_seq) AS inserted,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND f.qty_sold IS NOT DISTINCT FROM i.qty_sold AND f.net_sales IS NOT DISTINCT FROM i.net_sales AND f.percent_sales IS NOT DISTINCT FROM i.percent_sales) AS repeated,
  COUNT(*) FILTER (f.ingest_seq <> i.ingest_seq AND NOT (f.qty_sold IS NOT DISTINCT FROM i.qty_sold AND f.net_sales IS NOT DISTINCT FROM i.net_sales AND f.percent_sales IS NOT DISTINCT FROM i.percent_sales)) AS conflicting
FROM subcategory_sales f JOIN (SELECT * FROM subcategory_sales QUALIFY row_number() OVER (PARTITION BY pc_number, date, subcategory ORDER BY ingest_seq) = 1) i ON f.pc_number = i.pc_number AND f.date = i.date AND f.subcategory = i.subcategory
GROUP BY f.file_id
