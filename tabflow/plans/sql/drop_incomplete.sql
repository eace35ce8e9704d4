-- Rows with no missing value once TotalCharges is parsed.
WITH parsed AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(trim(TotalCharges), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS TotalCharges) FROM subscribers
)
SELECT * FROM parsed
WHERE customerID IS NOT NULL AND gender IS NOT NULL AND SeniorCitizen IS NOT NULL AND Partner IS NOT NULL AND Dependents IS NOT NULL AND tenure IS NOT NULL AND PhoneService IS NOT NULL AND MultipleLines IS NOT NULL AND InternetService IS NOT NULL AND OnlineSecurity IS NOT NULL AND OnlineBackup IS NOT NULL AND DeviceProtection IS NOT NULL AND TechSupport IS NOT NULL AND StreamingTV IS NOT NULL AND StreamingMovies IS NOT NULL AND Contract IS NOT NULL AND PaperlessBilling IS NOT NULL AND PaymentMethod IS NOT NULL AND MonthlyCharges IS NOT NULL AND TotalCharges IS NOT NULL AND Churn IS NOT NULL AND extracted_at IS NOT NULL AND NOT isnan(MonthlyCharges)
