WITH s AS (SELECT * FROM daypart_sales QUALIFY row_number() OVER (PARTITION BY pc_number, date, daypart ORDER BY ingest_seq) = 1),
p AS (SELECT daypart, CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(28,2)) AS net_sales,
             CAST(AVG(avg_check) AS DOUBLE) AS avg_check,
             CAST(COALESCE(SUM(check_count), 0) AS BIGINT) AS check_count FROM s GROUP BY daypart)
SELECT daypart, net_sales, avg_check, check_count,
       CASE WHEN SUM(check_count) OVER () <> 0 THEN CAST(check_count AS DOUBLE) / CAST(SUM(check_count) OVER () AS DOUBLE) END AS check_share
FROM p
