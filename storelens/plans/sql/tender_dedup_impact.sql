WITH t AS (SELECT pc_number, date, ingest_seq, detail_amount, CASE WHEN tender_type ILIKE '%gc%redeem%' OR tender_type ILIKE '%gift%card%redeem%' THEN 'gift_card_redeem' WHEN tender_type ILIKE '%uber%eats%' THEN 'uber_eats' WHEN tender_type ILIKE '%door%dash%' THEN 'door_dash' WHEN tender_type ILIKE '%grub%hub%' THEN 'grubhub' WHEN tender_type ILIKE '%visa%' THEN 'visa' WHEN tender_type ILIKE '%american express%' OR tender_type ILIKE '%amex%' THEN 'amex' WHEN tender_type ILIKE '%discover%' THEN 'discover' WHEN tender_type ILIKE '%mastercard%' OR tender_type ILIKE '%master card%' THEN 'mastercard' END AS category FROM tender_lines),
c AS (SELECT *, row_number() OVER (PARTITION BY pc_number, date, category ORDER BY ingest_seq) AS rn FROM t WHERE category IS NOT NULL)
SELECT category, CAST(COUNT(*) AS BIGINT) AS rows_before,
  CAST(COALESCE(SUM(detail_amount), 0) AS DECIMAL(28,2)) AS amount_before,
  CAST(COUNT(*) FILTER (WHERE rn = 1) AS BIGINT) AS rows_after,
  CAST(COALESCE(SUM(detail_amount) FILTER (WHERE rn = 1), 0) AS DECIMAL(28,2)) AS amount_after,
  CAST(COALESCE(SUM(detail_amount), 0) - COALESCE(SUM(detail_amount) FILTER (WHERE rn = 1), 0) AS DECIMAL(28,2)) AS discarded_amount
FROM c GROUP BY category
