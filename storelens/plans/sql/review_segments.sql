WITH r AS (SELECT * FROM guest_reviews QUALIFY row_number() OVER (PARTITION BY pc_number, response_datetime, comment, CASE WHEN comment IS NULL THEN review_id END ORDER BY review_id) = 1)
SELECT review_id, pc_number,
  COALESCE(osat >= 4 AND ltr >= 7, false) AS positive,
  COALESCE(osat <= 2, false) OR COALESCE(ltr <= 5, false) AS negative,
  COALESCE(accuracy = 'No', false) AS accuracy_issue,
  CASE WHEN osat >= 4 THEN 'high' WHEN osat = 3 THEN 'neutral' WHEN osat IS NOT NULL THEN 'low' END AS osat_band,
  CASE WHEN ltr >= 7 THEN 'high' WHEN ltr >= 4 THEN 'medium' WHEN ltr IS NOT NULL THEN 'low' END AS ltr_band,
  CASE WHEN ltr >= 9 THEN 'promoter' WHEN ltr >= 7 THEN 'passive' WHEN ltr IS NOT NULL THEN 'detractor' END AS nps_group
FROM r
