WITH fo AS (SELECT file_id, MIN(ingest_seq) AS seq FROM tender_lines GROUP BY file_id),
dw AS (SELECT d.date, d.file_id FROM (SELECT DISTINCT date, file_id FROM tender_lines) d JOIN fo USING (file_id)
       QUALIFY row_number() OVER (PARTITION BY d.date ORDER BY fo.seq DESC) = 1)
SELECT t.ingest_seq, t.file_id, t.pc_number, t.date, t.tender_type, t.detail_amount
FROM tender_lines t JOIN dw ON dw.date = t.date AND dw.file_id = t.file_id
