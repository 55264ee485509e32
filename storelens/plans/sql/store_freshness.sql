SELECT m.pc_number, MAX(s.date) AS last_date, CAST(COUNT(s.pc_number) AS BIGINT) AS rows, CAST(COUNT(DISTINCT s.date) AS BIGINT) AS days
FROM (SELECT DISTINCT pc_number FROM store_master) m LEFT JOIN sales_day s USING (pc_number) GROUP BY m.pc_number
