SELECT ingest_seq, pc_number, date, tender_type, detail_amount FROM tender_lines
QUALIFY row_number() OVER (PARTITION BY pc_number, date, tender_type ORDER BY ingest_seq DESC) = 1
