WITH f AS (
  SELECT review_id, list_filter([
    CASE WHEN pc_number IS NULL THEN 'pc_number_null' END,
    CASE WHEN report_date IS NULL THEN 'report_date_null' END,
    CASE WHEN response_datetime IS NULL THEN 'response_null' END,
    CASE WHEN length(pc_number) > 10 THEN 'pc_number_length' END,
    CASE WHEN length(order_channel) > 20 THEN 'channel_length' END,
    CASE WHEN length(accuracy) > 10 THEN 'accuracy_length' END,
    CASE WHEN osat NOT BETWEEN 1 AND 5 THEN 'osat_range' END,
    CASE WHEN ltr NOT BETWEEN 0 AND 10 THEN 'ltr_range' END], lambda x: x IS NOT NULL) AS failed
  FROM guest_reviews)
SELECT review_id, failed, len(failed) = 0 AS valid FROM f
