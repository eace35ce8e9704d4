-- Weights n / (classes * class size) over labelled current subscribers.
WITH valid_extracts AS (
  SELECT * FROM subscribers
  WHERE coalesce(trim(customerID), '') <> ''
    AND SeniorCitizen IN (0, 1)
    AND tenure IS NOT NULL AND tenure >= 0
    AND MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges) AND MonthlyCharges >= 0
    AND trim(gender) IN ('Female', 'Male')
    AND trim(Partner) IN ('No', 'Yes')
    AND trim(Dependents) IN ('No', 'Yes')
    AND trim(PhoneService) IN ('No', 'Yes')
    AND trim(MultipleLines) IN ('No', 'No phone service', 'Yes')
    AND trim(InternetService) IN ('DSL', 'Fiber optic', 'No')
    AND trim(OnlineSecurity) IN ('No', 'No internet service', 'Yes')
    AND trim(OnlineBackup) IN ('No', 'No internet service', 'Yes')
    AND trim(DeviceProtection) IN ('No', 'No internet service', 'Yes')
    AND trim(TechSupport) IN ('No', 'No internet service', 'Yes')
    AND trim(StreamingTV) IN ('No', 'No internet service', 'Yes')
    AND trim(StreamingMovies) IN ('No', 'No internet service', 'Yes')
    AND trim(Contract) IN ('Month-to-month', 'One year', 'Two year')
    AND trim(PaperlessBilling) IN ('No', 'Yes')
    AND trim(PaymentMethod) IN ('Bank transfer (automatic)', 'Credit card (automatic)', 'Electronic check', 'Mailed check')
    AND (Churn IS NULL OR trim(Churn) IN ('Yes', 'No'))
),
normalised AS (
  SELECT
    trim(customerID) AS customerID,
    trim(gender) AS gender,
    SeniorCitizen,
    trim(Partner) AS Partner,
    trim(Dependents) AS Dependents,
    tenure,
    trim(PhoneService) AS PhoneService,
    trim(MultipleLines) AS MultipleLines,
    trim(InternetService) AS InternetService,
    trim(OnlineSecurity) AS OnlineSecurity,
    trim(OnlineBackup) AS OnlineBackup,
    trim(DeviceProtection) AS DeviceProtection,
    trim(TechSupport) AS TechSupport,
    trim(StreamingTV) AS StreamingTV,
    trim(StreamingMovies) AS StreamingMovies,
    trim(Contract) AS Contract,
    trim(PaperlessBilling) AS PaperlessBilling,
    trim(PaymentMethod) AS PaymentMethod,
    MonthlyCharges,
    CASE WHEN regexp_matches(trim(TotalCharges), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS TotalCharges,
    CASE trim(Churn) WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn,
    extracted_at
  FROM valid_extracts
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customerID
    ORDER BY extracted_at DESC, tenure DESC, MonthlyCharges DESC, gender DESC NULLS LAST, SeniorCitizen DESC NULLS LAST, Partner DESC NULLS LAST, Dependents DESC NULLS LAST, PhoneService DESC NULLS LAST, MultipleLines DESC NULLS LAST, InternetService DESC NULLS LAST, OnlineSecurity DESC NULLS LAST, OnlineBackup DESC NULLS LAST, DeviceProtection DESC NULLS LAST, TechSupport DESC NULLS LAST, StreamingTV DESC NULLS LAST, StreamingMovies DESC NULLS LAST, Contract DESC NULLS LAST, PaperlessBilling DESC NULLS LAST, PaymentMethod DESC NULLS LAST, TotalCharges DESC NULLS LAST, churn DESC NULLS LAST) AS rn
  FROM normalised
),
current_subscribers AS (
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, churn, extracted_at FROM ranked WHERE rn = 1
),
lab AS (SELECT customerID, churn FROM current_subscribers WHERE churn IS NOT NULL),
k AS (SELECT churn, count(*) AS cnt FROM lab GROUP BY churn),
t AS (SELECT sum(cnt) AS n, count(*) AS classes FROM k)
SELECT lab.customerID, lab.churn, CAST(t.n AS DOUBLE) / (t.classes * k.cnt) AS weight
FROM lab JOIN k USING (churn), t
