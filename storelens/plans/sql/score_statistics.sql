WITH r AS (SELECT * FROM guest_reviews QUALIFY row_number() OVER (PARTITION BY pc_number, response_datetime, comment, CASE WHEN comment IS NULL THEN review_id END ORDER BY review_id) = 1),
l AS (SELECT 'osat' AS score_name, osat AS score FROM r WHERE osat IS NOT NULL
      UNION ALL SELECT 'ltr', ltr FROM r WHERE ltr IS NOT NULL)
SELECT score_name, CAST(COUNT(*) AS BIGINT) AS n, CAST(AVG(score) AS DOUBLE) AS mean,
  CAST(stddev_samp(score) AS DOUBLE) AS stddev, CAST(MIN(score) AS INTEGER) AS min,
  CAST(quantile_cont(score, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(score, 0.5) AS DOUBLE) AS median,
  CAST(quantile_cont(score, 0.75) AS DOUBLE) AS p75, CAST(MAX(score) AS INTEGER) AS max
FROM l GROUP BY score_name
