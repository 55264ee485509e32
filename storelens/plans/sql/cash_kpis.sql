WITH s AS (SELECT *, COALESCE(cash_in, 0) + COALESCE(paid_in, 0) - COALESCE(paid_out, 0) AS net_cash
           FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1)
SELECT CAST(COALESCE(SUM(cash_in), 0) AS DECIMAL(28,2)) AS cash_in,
       CAST(COALESCE(SUM(paid_in), 0) AS DECIMAL(28,2)) AS paid_in,
       CAST(COALESCE(SUM(paid_out), 0) AS DECIMAL(28,2)) AS paid_out,
       CAST(COALESCE(SUM(net_cash), 0) AS DECIMAL(28,2)) AS net_cash,
       CAST(AVG(net_cash) AS DOUBLE) AS avg_net_cash
FROM s
