WITH r AS (SELECT * FROM guest_reviews QUALIFY row_number() OVER (PARTITION BY pc_number, response_datetime, comment, CASE WHEN comment IS NULL THEN review_id END ORDER BY review_id) = 1)
SELECT 'osat' AS score_name, osat AS score, CAST(COUNT(*) AS BIGINT) AS reviews FROM r WHERE osat IS NOT NULL GROUP BY osat
UNION ALL
SELECT 'ltr', ltr, CAST(COUNT(*) AS BIGINT) FROM r WHERE ltr IS NOT NULL GROUP BY ltr
