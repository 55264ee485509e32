WITH r AS (SELECT * FROM guest_reviews QUALIFY row_number() OVER (PARTITION BY pc_number, response_datetime, comment, CASE WHEN comment IS NULL THEN review_id END ORDER BY review_id) = 1)
SELECT review_id, pc_number, response_datetime, osat, ltr, accuracy, comment FROM r
ORDER BY response_datetime DESC, review_id DESC LIMIT 50
