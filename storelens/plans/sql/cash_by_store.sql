WITH s AS (SELECT *, COALESCE(cash_in, 0) + COALESCE(paid_in, 0) - COALESCE(paid_out, 0) AS net_cash
           FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1)
SELECT pc_number, CAST(COALESCE(SUM(net_cash), 0) AS DECIMAL(28,2)) AS net_cash FROM s GROUP BY pc_number
