SELECT file_id, file_name, CASE WHEN contains(file_name, 'Labor Hours') THEN 'Labor Hours' WHEN contains(file_name, 'Sales by Daypart') THEN 'Sales by Daypart' WHEN contains(file_name, 'Sales by Subcategory') THEN 'Sales by Subcategory' WHEN contains(file_name, 'Tender Type') THEN 'Tender Type' WHEN contains(file_name, 'Sales Mix Detail') THEN 'Sales Mix Detail' WHEN contains(file_name, 'Menu Mix Metrics') THEN 'Menu Mix Metrics' WHEN starts_with(file_name, 'Matrix export') THEN 'Matrix Export' END AS report_type, COALESCE(TRY_CAST(NULLIF(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE), TRY_STRPTIME(NULLIF(regexp_extract(file_name, '(\d{2}-\d{2}-\d{4})', 1), ''), '%m-%d-%Y')::DATE) AS business_date, ends_with(file_name, '.xls') AS legacy, received_at
FROM report_files WHERE NOT contains(file_name, '_copy')
