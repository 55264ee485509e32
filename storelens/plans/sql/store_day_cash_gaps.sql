-- Store-days present in only one of the loaded sales (first arrival per
-- store-day) and loaded tender (first arrival per store, day and label) tables.
WITH s AS (
    SELECT pc_number, date, net_sales FROM sales_day
    QUALIFY row_number() OVER (PARTITION BY pc_number, date ORDER BY ingest_seq) = 1
),
t AS (
    SELECT pc_number, date, detail_amount FROM tender_lines
    QUALIFY row_number() OVER (PARTITION BY pc_number, date, tender_type ORDER BY ingest_seq) = 1
),
sd AS (
    SELECT pc_number, date, sum(net_sales) AS net_sales FROM s
    WHERE pc_number IS NOT NULL AND date IS NOT NULL GROUP BY pc_number, date
),
td AS (
    SELECT pc_number, date, count(*) AS tender_rows, sum(detail_amount) AS tender_amount FROM t
    WHERE pc_number IS NOT NULL AND date IS NOT NULL GROUP BY pc_number, date
)
SELECT coalesce(sd.pc_number, td.pc_number) AS pc_number, coalesce(sd.date, td.date) AS date,
       CASE WHEN td.pc_number IS NULL THEN 'sales without tenders' ELSE 'tenders without sales' END AS gap,
       sd.net_sales, coalesce(td.tender_rows, 0) AS tender_rows, td.tender_amount
FROM sd FULL OUTER JOIN td ON sd.pc_number = td.pc_number AND sd.date = td.date
WHERE sd.pc_number IS NULL OR td.pc_number IS NULL
