SELECT pc_number, date, tender_type, CAST(COUNT(*) AS BIGINT) AS copies, MIN(ingest_seq) AS first_seq,
       MAX(ingest_seq) AS last_seq,
       (COUNT(DISTINCT detail_amount) + MAX(CASE WHEN detail_amount IS NULL THEN 1 ELSE 0 END)) > 1 AS amounts_differ
FROM tender_lines GROUP BY pc_number, date, tender_type HAVING COUNT(*) > 1
