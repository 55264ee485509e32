SELECT tender_type, CASE WHEN tender_type ILIKE '%gc%redeem%' OR tender_type ILIKE '%gift%card%redeem%' THEN 'gift_card_redeem' WHEN tender_type ILIKE '%uber%eats%' THEN 'uber_eats' WHEN tender_type ILIKE '%door%dash%' THEN 'door_dash' WHEN tender_type ILIKE '%grub%hub%' THEN 'grubhub' WHEN tender_type ILIKE '%visa%' THEN 'visa' WHEN tender_type ILIKE '%american express%' OR tender_type ILIKE '%amex%' THEN 'amex' WHEN tender_type ILIKE '%discover%' THEN 'discover' WHEN tender_type ILIKE '%mastercard%' OR tender_type ILIKE '%master card%' THEN 'mastercard' END AS category, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(detail_amount), 0) AS DECIMAL(28,2)) AS amount
FROM tender_lines GROUP BY 1, 2
