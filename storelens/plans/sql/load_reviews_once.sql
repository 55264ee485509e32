SELECT review_id, pc_number, response_datetime, comment, osat, ltr, created_at FROM guest_reviews
QUALIFY row_number() OVER (PARTITION BY pc_number, response_datetime, comment, CASE WHEN comment IS NULL THEN review_id END ORDER BY review_id) = 1
