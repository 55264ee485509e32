WITH s AS (SELECT * FROM labor_lines QUALIFY row_number() OVER (PARTITION BY pc_number, date, labor_position ORDER BY ingest_seq) = 1)
SELECT labor_position,
       CAST(COALESCE(SUM(total_hours), 0) AS DECIMAL(28,2)) AS total_hours,
       CAST(COALESCE(SUM(reg_hours), 0) AS DECIMAL(28,2)) AS reg_hours,
       CAST(COALESCE(SUM(ot_hours), 0) AS DECIMAL(28,2)) AS ot_hours,
       CAST(COALESCE(SUM(total_pay), 0) AS DECIMAL(28,2)) AS total_pay,
       CAST(AVG(percent_labor) AS DOUBLE) AS avg_percent_labor
FROM s GROUP BY labor_position
