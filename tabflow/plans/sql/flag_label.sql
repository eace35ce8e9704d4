-- Churn text: exactly Yes is 1, every other value 0.
SELECT customerID, extracted_at, Churn,
  CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS churn_flag
FROM subscribers
