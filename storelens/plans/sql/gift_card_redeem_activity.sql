WITH t AS (SELECT * FROM tender_lines WHERE tender_type ILIKE '%gc%redeem%' OR tender_type ILIKE '%gift%card%redeem%')
SELECT date, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(detail_amount) AS DECIMAL(28,2)) AS amount,
       MIN(detail_amount) AS min_amount, MAX(detail_amount) AS max_amount
FROM t GROUP BY ROLLUP (date)
