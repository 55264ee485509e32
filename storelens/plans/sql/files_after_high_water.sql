WITH f AS (SELECT file_id, file_name, COALESCE(TRY_CAST(NULLIF(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE), TRY_STRPTIME(NULLIF(regexp_extract(file_name, '(\d{2}-\d{2}-\d{4})', 1), ''), '%m-%d-%Y')::DATE) AS business_date FROM report_files)
SELECT file_id, file_name, business_date FROM f
WHERE business_date IS NOT NULL AND ((SELECT MAX(date) FROM sales_day) IS NULL OR business_date > (SELECT MAX(date) FROM sales_day))
