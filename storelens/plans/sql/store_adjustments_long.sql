WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1),
w AS (SELECT pc_number, CAST(SUM(COALESCE(dd_discount, 0)) AS DECIMAL(28,2)) AS discount,
             CAST(SUM(COALESCE(void_amount, 0)) AS DECIMAL(28,2)) AS void_amount,
             CAST(SUM(COALESCE(refund, 0)) AS DECIMAL(28,2)) AS refund FROM s GROUP BY pc_number)
SELECT pc_number, 'discount' AS measure, discount AS value FROM w
UNION ALL SELECT pc_number, 'void_amount', void_amount FROM w
UNION ALL SELECT pc_number, 'refund', refund FROM w
