WITH r AS (SELECT * FROM guest_reviews QUALIFY row_number() OVER (PARTITION BY pc_number, response_datetime, comment, CASE WHEN comment IS NULL THEN review_id END ORDER BY review_id) = 1)
SELECT CAST(COUNT(*) AS BIGINT) AS reviews, CAST(AVG(osat) AS DOUBLE) AS avg_osat, CAST(AVG(ltr) AS DOUBLE) AS avg_ltr,
  CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE accuracy = 'Yes') / COUNT(*) END AS pct_accurate,
  CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE ltr >= 9) / COUNT(*) END AS pct_ltr_9_10
FROM r
