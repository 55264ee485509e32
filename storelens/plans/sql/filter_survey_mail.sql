WITH b AS (SELECT CAST(date_trunc('month', MAX(received_at)) AS TIMESTAMP) AS lo,
                  CAST(CAST(MAX(received_at) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS hi FROM survey_mail)
SELECT message_id, received_at, subject FROM survey_mail, b
WHERE received_at >= b.lo AND received_at < b.hi
  AND (subject LIKE '%Guest feedback alert%' OR lower(sender) LIKE '%alerts@feedback.invalid%')
