-- Churn text: exactly Yes is 1, exactly No is 0, anything else NULL.
SELECT customerID, extracted_at, Churn,
  CAST(CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS INTEGER) AS churn_flag
FROM subscribers
