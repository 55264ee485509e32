WITH r AS (SELECT * FROM guest_reviews QUALIFY row_number() OVER (PARTITION BY pc_number, response_datetime, comment, CASE WHEN comment IS NULL THEN review_id END ORDER BY review_id) = 1)
SELECT report_date, CAST(COUNT(*) AS BIGINT) AS reviews, CAST(AVG(osat) AS DOUBLE) AS avg_osat, CAST(AVG(ltr) AS DOUBLE) AS avg_ltr
FROM r GROUP BY report_date
