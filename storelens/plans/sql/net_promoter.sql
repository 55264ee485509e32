WITH r AS (SELECT * FROM guest_reviews QUALIFY row_number() OVER (PARTITION BY pc_number, response_datetime, comment, CASE WHEN comment IS NULL THEN review_id END ORDER BY review_id) = 1)
SELECT pc_number, CAST(COUNT(*) AS BIGINT) AS reviews,
  CAST(COUNT(*) FILTER (WHERE ltr >= 9) AS BIGINT) AS promoters,
  CAST(COUNT(*) FILTER (WHERE ltr BETWEEN 0 AND 6) AS BIGINT) AS detractors,
  100.0 * COUNT(*) FILTER (WHERE ltr >= 9) / COUNT(*) - 100.0 * COUNT(*) FILTER (WHERE ltr BETWEEN 0 AND 6) / COUNT(*) AS nps
FROM r GROUP BY pc_number
