WITH t AS (SELECT * FROM tender_lines QUALIFY row_number() OVER (PARTITION BY pc_number, date, tender_type ORDER BY ingest_seq) = 1),
k AS (SELECT detail_amount, pc_number,
        CASE lower(tender_type)
          WHEN '4000059 crdit card - discover' THEN 'Discover' WHEN '4000061 credit card - visa' THEN 'Visa'
          WHEN '4000060 credit card - mastercard' THEN 'Mastercard' WHEN '4000058 credir card - amex' THEN 'Amex'
          WHEN '4000065 gift card redeem' THEN 'GC Redeem' WHEN '4000098' THEN 'Grubhub' WHEN '4000106' THEN 'Uber Eats'
          WHEN '4000107' THEN 'Doordash' WHEN '4000097' THEN 'GC Redeem Offline' ELSE lower(tender_type) END AS label
      FROM t WHERE lower(tender_type) NOT LIKE '%gl%')
SELECT pc_number, label, CAST(COALESCE(SUM(detail_amount), 0) AS DECIMAL(28,2)) AS amount FROM k GROUP BY pc_number, label
