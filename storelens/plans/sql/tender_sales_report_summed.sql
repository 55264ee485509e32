WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
t AS (SELECT pc_number, date, detail_amount,
        CASE lower(trim(tender_type))
          WHEN 'visa' THEN 'visa' WHEN 'visa-kiosk' THEN 'visa' WHEN 'visa - kiosk' THEN 'visa'
          WHEN 'mastercard' THEN 'mastercard' WHEN 'mastercard - kiosk' THEN 'mastercard'
          WHEN 'discover' THEN 'discover' WHEN 'amex' THEN 'amex'
          WHEN 'gc redeem' THEN 'gift_card_redeem' WHEN 'gift card redeem' THEN 'gift_card_redeem'
          WHEN 'gift card redeem offline' THEN 'gift_card_redeem'
          WHEN 'uber eats' THEN 'uber_eats' WHEN 'doordash' THEN 'door_dash' WHEN 'door dash' THEN 'door_dash'
          WHEN 'grub hub' THEN 'grubhub' WHEN 'grubhub' THEN 'grubhub' END AS col
      FROM tender_lines),
pv AS (SELECT pc_number, date,
  SUM(detail_amount) FILTER (WHERE col = 'mastercard') AS mastercard,
  SUM(detail_amount) FILTER (WHERE col = 'visa') AS visa,
  SUM(detail_amount) FILTER (WHERE col = 'discover') AS discover,
  SUM(detail_amount) FILTER (WHERE col = 'amex') AS amex,
  SUM(detail_amount) FILTER (WHERE col = 'gift_card_redeem') AS gift_card_redeem,
  SUM(detail_amount) FILTER (WHERE col = 'uber_eats') AS uber_eats,
  SUM(detail_amount) FILTER (WHERE col = 'door_dash') AS door_dash,
  SUM(detail_amount) FILTER (WHERE col = 'grubhub') AS grubhub
  FROM t WHERE col IS NOT NULL GROUP BY pc_number, date)
SELECT s.pc_number, s.date, strftime(s.date, '%a') AS weekday,
  CAST(COALESCE(s.dd_adjusted_no_markup, 0) AS DECIMAL(18,2)) AS adjusted_sales,
  CAST(COALESCE(s.pa_sales_tax, 0) AS DECIMAL(18,2)) AS sales_tax,
  CAST(ABS(COALESCE(s.gift_card_sales, 0)) AS DECIMAL(18,2)) AS gift_card,
  CAST(COALESCE(s.dd_adjusted_no_markup, 0) + COALESCE(s.pa_sales_tax, 0) + ABS(COALESCE(s.gift_card_sales, 0)) AS DECIMAL(21,2)) AS total,
  CAST(COALESCE(s.cash_in, 0) AS DECIMAL(18,2)) AS cash_in,
  CAST(COALESCE(pv.mastercard, 0) AS DECIMAL(28,2)) AS mastercard,
  CAST(COALESCE(pv.visa, 0) AS DECIMAL(28,2)) AS visa,
  CAST(COALESCE(pv.discover, 0) AS DECIMAL(28,2)) AS discover,
  CAST(COALESCE(pv.amex, 0) AS DECIMAL(28,2)) AS amex,
  CAST(COALESCE(pv.gift_card_redeem, 0) AS DECIMAL(28,2)) AS gift_card_redeem,
  CAST(COALESCE(pv.uber_eats, 0) AS DECIMAL(28,2)) AS uber_eats,
  CAST(COALESCE(pv.door_dash, 0) AS DECIMAL(28,2)) AS door_dash,
  CAST(COALESCE(pv.grubhub, 0) AS DECIMAL(28,2)) AS grubhub,
  CAST(COALESCE(s.paid_out, 0) AS DECIMAL(18,2)) AS paid_out
FROM s LEFT JOIN pv ON pv.pc_number = s.pc_number AND pv.date = s.date
