WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1)
SELECT date, CAST(COUNT(DISTINCT pc_number) AS BIGINT) AS stores,
       CAST(SUM(net_sales) AS DECIMAL(28,2)) AS net_sales,
       CAST(SUM(gift_card_sales) AS DECIMAL(28,2)) AS gift_card_sales
FROM s GROUP BY date
