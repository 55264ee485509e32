SELECT tender_type, CAST(COUNT(*) AS BIGINT) AS rows, MIN(date) AS first_date, MAX(date) AS last_date
FROM tender_lines GROUP BY tender_type
