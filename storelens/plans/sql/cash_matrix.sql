WITH s AS (SELECT *, COALESCE(cash_in, 0) + COALESCE(paid_in, 0) - COALESCE(paid_out, 0) AS net_cash
           FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
d AS (SELECT DISTINCT date FROM s), p AS (SELECT DISTINCT pc_number FROM s),
cells AS (SELECT d.date, p.pc_number, COALESCE((SELECT SUM(net_cash) FROM s WHERE s.date = d.date AND s.pc_number = p.pc_number), 0) AS net_cash
          FROM d CROSS JOIN p)
SELECT date, pc_number, CAST(SUM(net_cash) AS DECIMAL(28,2)) AS net_cash FROM cells GROUP BY CUBE (date, pc_number)
