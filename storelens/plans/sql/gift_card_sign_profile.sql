WITH s AS (SELECT * FROM sales_day QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1)
SELECT CAST(COUNT(*) FILTER (WHERE gift_card_sales > 0) AS BIGINT) AS positive,
       CAST(COUNT(*) FILTER (WHERE gift_card_sales < 0) AS BIGINT) AS negative,
       CAST(COUNT(*) FILTER (WHERE gift_card_sales = 0) AS BIGINT) AS zero,
       CAST(COUNT(*) FILTER (WHERE gift_card_sales IS NULL) AS BIGINT) AS nulls,
       MIN(gift_card_sales) AS min, MAX(gift_card_sales) AS max,
       CAST(SUM(gift_card_sales) AS DECIMAL(28,2)) AS total, CAST(AVG(gift_card_sales) AS DOUBLE) AS mean
FROM s
