-- Valid requests encoded as 45 doubles: four numerics, then one indicator per known level.
WITH first_delivery AS (
  SELECT request_id, received_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM score_requests
  ) WHERE rn = 1
),
objects AS (
  SELECT request_id, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS obj, payload
  FROM first_delivery
),
fields AS (
  SELECT request_id,
    CASE WHEN obj THEN json_type(payload, '$.SeniorCitizen') END AS k_SeniorCitizen, CASE WHEN obj THEN payload ->> '$.SeniorCitizen' END AS t_SeniorCitizen,
    CASE WHEN obj THEN json_type(payload, '$.tenure') END AS k_tenure, CASE WHEN obj THEN payload ->> '$.tenure' END AS t_tenure,
    CASE WHEN obj THEN json_type(payload, '$.MonthlyCharges') END AS k_MonthlyCharges, CASE WHEN obj THEN payload ->> '$.MonthlyCharges' END AS t_MonthlyCharges,
    CASE WHEN obj THEN json_type(payload, '$.TotalCharges') END AS k_TotalCharges, CASE WHEN obj THEN payload ->> '$.TotalCharges' END AS t_TotalCharges,
    CASE WHEN obj THEN json_type(payload, '$.gender') END AS k_gender, CASE WHEN obj THEN payload ->> '$.gender' END AS t_gender,
    CASE WHEN obj THEN json_type(payload, '$.Partner') END AS k_Partner, CASE WHEN obj THEN payload ->> '$.Partner' END AS t_Partner,
    CASE WHEN obj THEN json_type(payload, '$.Dependents') END AS k_Dependents, CASE WHEN obj THEN payload ->> '$.Dependents' END AS t_Dependents,
    CASE WHEN obj THEN json_type(payload, '$.PhoneService') END AS k_PhoneService, CASE WHEN obj THEN payload ->> '$.PhoneService' END AS t_PhoneService,
    CASE WHEN obj THEN json_type(payload, '$.MultipleLines') END AS k_MultipleLines, CASE WHEN obj THEN payload ->> '$.MultipleLines' END AS t_MultipleLines,
    CASE WHEN obj THEN json_type(payload, '$.InternetService') END AS k_InternetService, CASE WHEN obj THEN payload ->> '$.InternetService' END AS t_InternetService,
    CASE WHEN obj THEN json_type(payload, '$.OnlineSecurity') END AS k_OnlineSecurity, CASE WHEN obj THEN payload ->> '$.OnlineSecurity' END AS t_OnlineSecurity,
    CASE WHEN obj THEN json_type(payload, '$.OnlineBackup') END AS k_OnlineBackup, CASE WHEN obj THEN payload ->> '$.OnlineBackup' END AS t_OnlineBackup,
    CASE WHEN obj THEN json_type(payload, '$.DeviceProtection') END AS k_DeviceProtection, CASE WHEN obj THEN payload ->> '$.DeviceProtection' END AS t_DeviceProtection,
    CASE WHEN obj THEN json_type(payload, '$.TechSupport') END AS k_TechSupport, CASE WHEN obj THEN payload ->> '$.TechSupport' END AS t_TechSupport,
    CASE WHEN obj THEN json_type(payload, '$.StreamingTV') END AS k_StreamingTV, CASE WHEN obj THEN payload ->> '$.StreamingTV' END AS t_StreamingTV,
    CASE WHEN obj THEN json_type(payload, '$.StreamingMovies') END AS k_StreamingMovies, CASE WHEN obj THEN payload ->> '$.StreamingMovies' END AS t_StreamingMovies,
    CASE WHEN obj THEN json_type(payload, '$.Contract') END AS k_Contract, CASE WHEN obj THEN payload ->> '$.Contract' END AS t_Contract,
    CASE WHEN obj THEN json_type(payload, '$.PaperlessBilling') END AS k_PaperlessBilling, CASE WHEN obj THEN payload ->> '$.PaperlessBilling' END AS t_PaperlessBilling,
    CASE WHEN obj THEN json_type(payload, '$.PaymentMethod') END AS k_PaymentMethod, CASE WHEN obj THEN payload ->> '$.PaymentMethod' END AS t_PaymentMethod
  FROM objects WHERE obj
),
typed AS (
  SELECT d.request_id, d.received_at, o.obj,
    k_SeniorCitizen, t_SeniorCitizen, k_tenure, t_tenure, k_MonthlyCharges, t_MonthlyCharges, k_TotalCharges, t_TotalCharges, k_gender, t_gender, k_Partner, t_Partner, k_Dependents, t_Dependents, k_PhoneService, t_PhoneService, k_MultipleLines, t_MultipleLines, k_InternetService, t_InternetService, k_OnlineSecurity, t_OnlineSecurity, k_OnlineBackup, t_OnlineBackup, k_DeviceProtection, t_DeviceProtection, k_TechSupport, t_TechSupport, k_StreamingTV, t_StreamingTV, k_StreamingMovies, t_StreamingMovies, k_Contract, t_Contract, k_PaperlessBilling, t_PaperlessBilling, k_PaymentMethod, t_PaymentMethod,
    CAST(CASE WHEN (k_SeniorCitizen IS NOT NULL AND k_SeniorCitizen <> 'NULL') AND (k_SeniorCitizen IN ('UBIGINT', 'BIGINT', 'HUGEINT') OR (k_SeniorCitizen = 'VARCHAR' AND regexp_matches(t_SeniorCitizen, '^[0-9]+$'))) AND (TRY_CAST(t_SeniorCitizen AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN TRY_CAST(t_SeniorCitizen AS BIGINT) END AS INTEGER) AS SeniorCitizen, CAST(CASE WHEN (k_tenure IS NOT NULL AND k_tenure <> 'NULL') AND (k_tenure IN ('UBIGINT', 'BIGINT', 'HUGEINT') OR (k_tenure = 'VARCHAR' AND regexp_matches(t_tenure, '^[0-9]+$'))) AND (TRY_CAST(t_tenure AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN TRY_CAST(t_tenure AS BIGINT) END AS INTEGER) AS tenure, CASE WHEN (k_MonthlyCharges IS NOT NULL AND k_MonthlyCharges <> 'NULL') AND (k_MonthlyCharges IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') OR (k_MonthlyCharges = 'VARCHAR' AND regexp_matches(trim(t_MonthlyCharges), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) THEN TRY_CAST(trim(t_MonthlyCharges) AS DOUBLE) END AS MonthlyCharges, CASE WHEN (k_TotalCharges IS NOT NULL AND k_TotalCharges <> 'NULL') AND (k_TotalCharges IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') OR (k_TotalCharges = 'VARCHAR' AND regexp_matches(trim(t_TotalCharges), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) THEN TRY_CAST(trim(t_TotalCharges) AS DOUBLE) END AS TotalCharges, CASE WHEN (k_gender IS NOT NULL AND k_gender <> 'NULL') THEN t_gender END AS gender, CASE WHEN (k_Partner IS NOT NULL AND k_Partner <> 'NULL') THEN t_Partner END AS Partner, CASE WHEN (k_Dependents IS NOT NULL AND k_Dependents <> 'NULL') THEN t_Dependents END AS Dependents, CASE WHEN (k_PhoneService IS NOT NULL AND k_PhoneService <> 'NULL') THEN t_PhoneService END AS PhoneService, CASE WHEN (k_MultipleLines IS NOT NULL AND k_MultipleLines <> 'NULL') THEN t_MultipleLines END AS MultipleLines, CASE WHEN (k_InternetService IS NOT NULL AND k_InternetService <> 'NULL') THEN t_InternetService END AS InternetService, CASE WHEN (k_OnlineSecurity IS NOT NULL AND k_OnlineSecurity <> 'NULL') THEN t_OnlineSecurity END AS OnlineSecurity, CASE WHEN (k_OnlineBackup IS NOT NULL AND k_OnlineBackup <> 'NULL') THEN t_OnlineBackup END AS OnlineBackup, CASE WHEN (k_DeviceProtection IS NOT NULL AND k_DeviceProtection <> 'NULL') THEN t_DeviceProtection END AS DeviceProtection, CASE WHEN (k_TechSupport IS NOT NULL AND k_TechSupport <> 'NULL') THEN t_TechSupport END AS TechSupport, CASE WHEN (k_StreamingTV IS NOT NULL AND k_StreamingTV <> 'NULL') THEN t_StreamingTV END AS StreamingTV, CASE WHEN (k_StreamingMovies IS NOT NULL AND k_StreamingMovies <> 'NULL') THEN t_StreamingMovies END AS StreamingMovies, CASE WHEN (k_Contract IS NOT NULL AND k_Contract <> 'NULL') THEN t_Contract END AS Contract, CASE WHEN (k_PaperlessBilling IS NOT NULL AND k_PaperlessBilling <> 'NULL') THEN t_PaperlessBilling END AS PaperlessBilling, CASE WHEN (k_PaymentMethod IS NOT NULL AND k_PaymentMethod <> 'NULL') THEN t_PaymentMethod END AS PaymentMethod
  FROM first_delivery d JOIN objects o USING (request_id) LEFT JOIN fields f USING (request_id)
),
flagged AS (
  SELECT *, (obj AND NOT (k_SeniorCitizen IS NOT NULL AND k_SeniorCitizen <> 'NULL')) AS m_SeniorCitizen, (obj AND (k_SeniorCitizen IS NOT NULL AND k_SeniorCitizen <> 'NULL') AND NOT ((k_SeniorCitizen IN ('UBIGINT', 'BIGINT', 'HUGEINT') OR (k_SeniorCitizen = 'VARCHAR' AND regexp_matches(t_SeniorCitizen, '^[0-9]+$'))) AND coalesce((TRY_CAST(t_SeniorCitizen AS HUGEINT) BETWEEN -2147483648 AND 2147483647), false))) AS b_SeniorCitizen, (obj AND NOT (k_tenure IS NOT NULL AND k_tenure <> 'NULL')) AS m_tenure, (obj AND (k_tenure IS NOT NULL AND k_tenure <> 'NULL') AND NOT ((k_tenure IN ('UBIGINT', 'BIGINT', 'HUGEINT') OR (k_tenure = 'VARCHAR' AND regexp_matches(t_tenure, '^[0-9]+$'))) AND coalesce((TRY_CAST(t_tenure AS HUGEINT) BETWEEN -2147483648 AND 2147483647), false))) AS b_tenure, (obj AND NOT (k_MonthlyCharges IS NOT NULL AND k_MonthlyCharges <> 'NULL')) AS m_MonthlyCharges, (obj AND (k_MonthlyCharges IS NOT NULL AND k_MonthlyCharges <> 'NULL') AND NOT (k_MonthlyCharges IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') OR (k_MonthlyCharges = 'VARCHAR' AND regexp_matches(trim(t_MonthlyCharges), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')))) AS b_MonthlyCharges, (obj AND NOT (k_TotalCharges IS NOT NULL AND k_TotalCharges <> 'NULL')) AS m_TotalCharges, (obj AND (k_TotalCharges IS NOT NULL AND k_TotalCharges <> 'NULL') AND NOT (k_TotalCharges IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') OR (k_TotalCharges = 'VARCHAR' AND regexp_matches(trim(t_TotalCharges), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')))) AS b_TotalCharges, (obj AND NOT (k_gender IS NOT NULL AND k_gender <> 'NULL')) AS m_gender, false AS b_gender, (obj AND NOT (k_Partner IS NOT NULL AND k_Partner <> 'NULL')) AS m_Partner, false AS b_Partner, (obj AND NOT (k_Dependents IS NOT NULL AND k_Dependents <> 'NULL')) AS m_Dependents, false AS b_Dependents, (obj AND NOT (k_PhoneService IS NOT NULL AND k_PhoneService <> 'NULL')) AS m_PhoneService, false AS b_PhoneService, (obj AND NOT (k_MultipleLines IS NOT NULL AND k_MultipleLines <> 'NULL')) AS m_MultipleLines, false AS b_MultipleLines, (obj AND NOT (k_InternetService IS NOT NULL AND k_InternetService <> 'NULL')) AS m_InternetService, false AS b_InternetService, (obj AND NOT (k_OnlineSecurity IS NOT NULL AND k_OnlineSecurity <> 'NULL')) AS m_OnlineSecurity, false AS b_OnlineSecurity, (obj AND NOT (k_OnlineBackup IS NOT NULL AND k_OnlineBackup <> 'NULL')) AS m_OnlineBackup, false AS b_OnlineBackup, (obj AND NOT (k_DeviceProtection IS NOT NULL AND k_DeviceProtection <> 'NULL')) AS m_DeviceProtection, false AS b_DeviceProtection, (obj AND NOT (k_TechSupport IS NOT NULL AND k_TechSupport <> 'NULL')) AS m_TechSupport, false AS b_TechSupport, (obj AND NOT (k_StreamingTV IS NOT NULL AND k_StreamingTV <> 'NULL')) AS m_StreamingTV, false AS b_StreamingTV, (obj AND NOT (k_StreamingMovies IS NOT NULL AND k_StreamingMovies <> 'NULL')) AS m_StreamingMovies, false AS b_StreamingMovies, (obj AND NOT (k_Contract IS NOT NULL AND k_Contract <> 'NULL')) AS m_Contract, false AS b_Contract, (obj AND NOT (k_PaperlessBilling IS NOT NULL AND k_PaperlessBilling <> 'NULL')) AS m_PaperlessBilling, false AS b_PaperlessBilling, (obj AND NOT (k_PaymentMethod IS NOT NULL AND k_PaymentMethod <> 'NULL')) AS m_PaymentMethod, false AS b_PaymentMethod FROM typed
),
checked AS (
  SELECT request_id, received_at,
    list_sort(list_filter([CASE WHEN NOT obj THEN 'malformed' END, CASE WHEN m_SeniorCitizen THEN 'missing:SeniorCitizen' END, CASE WHEN b_SeniorCitizen THEN 'type:SeniorCitizen' END, CASE WHEN m_tenure THEN 'missing:tenure' END, CASE WHEN b_tenure THEN 'type:tenure' END, CASE WHEN tenure < 0 THEN 'range:tenure' END, CASE WHEN m_MonthlyCharges THEN 'missing:MonthlyCharges' END, CASE WHEN b_MonthlyCharges THEN 'type:MonthlyCharges' END, CASE WHEN MonthlyCharges < 0 THEN 'range:MonthlyCharges' END, CASE WHEN m_TotalCharges THEN 'missing:TotalCharges' END, CASE WHEN b_TotalCharges THEN 'type:TotalCharges' END, CASE WHEN TotalCharges < 0 THEN 'range:TotalCharges' END, CASE WHEN m_gender THEN 'missing:gender' END, CASE WHEN b_gender THEN 'type:gender' END, CASE WHEN gender IS NOT NULL AND gender NOT IN ('Female', 'Male') THEN 'level:gender' END, CASE WHEN m_Partner THEN 'missing:Partner' END, CASE WHEN b_Partner THEN 'type:Partner' END, CASE WHEN Partner IS NOT NULL AND Partner NOT IN ('No', 'Yes') THEN 'level:Partner' END, CASE WHEN m_Dependents THEN 'missing:Dependents' END, CASE WHEN b_Dependents THEN 'type:Dependents' END, CASE WHEN Dependents IS NOT NULL AND Dependents NOT IN ('No', 'Yes') THEN 'level:Dependents' END, CASE WHEN m_PhoneService THEN 'missing:PhoneService' END, CASE WHEN b_PhoneService THEN 'type:PhoneService' END, CASE WHEN PhoneService IS NOT NULL AND PhoneService NOT IN ('No', 'Yes') THEN 'level:PhoneService' END, CASE WHEN m_MultipleLines THEN 'missing:MultipleLines' END, CASE WHEN b_MultipleLines THEN 'type:MultipleLines' END, CASE WHEN MultipleLines IS NOT NULL AND MultipleLines NOT IN ('No', 'No phone service', 'Yes') THEN 'level:MultipleLines' END, CASE WHEN m_InternetService THEN 'missing:InternetService' END, CASE WHEN b_InternetService THEN 'type:InternetService' END, CASE WHEN InternetService IS NOT NULL AND InternetService NOT IN ('DSL', 'Fiber optic', 'No') THEN 'level:InternetService' END, CASE WHEN m_OnlineSecurity THEN 'missing:OnlineSecurity' END, CASE WHEN b_OnlineSecurity THEN 'type:OnlineSecurity' END, CASE WHEN OnlineSecurity IS NOT NULL AND OnlineSecurity NOT IN ('No', 'No internet service', 'Yes') THEN 'level:OnlineSecurity' END, CASE WHEN m_OnlineBackup THEN 'missing:OnlineBackup' END, CASE WHEN b_OnlineBackup THEN 'type:OnlineBackup' END, CASE WHEN OnlineBackup IS NOT NULL AND OnlineBackup NOT IN ('No', 'No internet service', 'Yes') THEN 'level:OnlineBackup' END, CASE WHEN m_DeviceProtection THEN 'missing:DeviceProtection' END, CASE WHEN b_DeviceProtection THEN 'type:DeviceProtection' END, CASE WHEN DeviceProtection IS NOT NULL AND DeviceProtection NOT IN ('No', 'No internet service', 'Yes') THEN 'level:DeviceProtection' END, CASE WHEN m_TechSupport THEN 'missing:TechSupport' END, CASE WHEN b_TechSupport THEN 'type:TechSupport' END, CASE WHEN TechSupport IS NOT NULL AND TechSupport NOT IN ('No', 'No internet service', 'Yes') THEN 'level:TechSupport' END, CASE WHEN m_StreamingTV THEN 'missing:StreamingTV' END, CASE WHEN b_StreamingTV THEN 'type:StreamingTV' END, CASE WHEN StreamingTV IS NOT NULL AND StreamingTV NOT IN ('No', 'No internet service', 'Yes') THEN 'level:StreamingTV' END, CASE WHEN m_StreamingMovies THEN 'missing:StreamingMovies' END, CASE WHEN b_StreamingMovies THEN 'type:StreamingMovies' END, CASE WHEN StreamingMovies IS NOT NULL AND StreamingMovies NOT IN ('No', 'No internet service', 'Yes') THEN 'level:StreamingMovies' END, CASE WHEN m_Contract THEN 'missing:Contract' END, CASE WHEN b_Contract THEN 'type:Contract' END, CASE WHEN Contract IS NOT NULL AND Contract NOT IN ('Month-to-month', 'One year', 'Two year') THEN 'level:Contract' END, CASE WHEN m_PaperlessBilling THEN 'missing:PaperlessBilling' END, CASE WHEN b_PaperlessBilling THEN 'type:PaperlessBilling' END, CASE WHEN PaperlessBilling IS NOT NULL AND PaperlessBilling NOT IN ('No', 'Yes') THEN 'level:PaperlessBilling' END, CASE WHEN m_PaymentMethod THEN 'missing:PaymentMethod' END, CASE WHEN b_PaymentMethod THEN 'type:PaymentMethod' END, CASE WHEN PaymentMethod IS NOT NULL AND PaymentMethod NOT IN ('Bank transfer (automatic)', 'Credit card (automatic)', 'Electronic check', 'Mailed check') THEN 'level:PaymentMethod' END], lambda x: x IS NOT NULL)) AS reasons,
    SeniorCitizen, tenure, MonthlyCharges, TotalCharges, gender, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod
  FROM flagged
)
SELECT request_id,
  [CAST(SeniorCitizen AS DOUBLE), CAST(tenure AS DOUBLE), MonthlyCharges, TotalCharges, CASE WHEN gender = 'Female' THEN 1.0 ELSE 0.0 END, CASE WHEN gender = 'Male' THEN 1.0 ELSE 0.0 END, CASE WHEN Partner = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN Partner = 'Yes' THEN 1.0 ELSE 0.0 END, CASE WHEN Dependents = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN Dependents = 'Yes' THEN 1.0 ELSE 0.0 END, CASE WHEN PhoneService = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN PhoneService = 'Yes' THEN 1.0 ELSE 0.0 END, CASE WHEN MultipleLines = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN MultipleLines = 'No phone service' THEN 1.0 ELSE 0.0 END, CASE WHEN MultipleLines = 'Yes' THEN 1.0 ELSE 0.0 END, CASE WHEN InternetService = 'DSL' THEN 1.0 ELSE 0.0 END, CASE WHEN InternetService = 'Fiber optic' THEN 1.0 ELSE 0.0 END, CASE WHEN InternetService = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN OnlineSecurity = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN OnlineSecurity = 'No internet service' THEN 1.0 ELSE 0.0 END, CASE WHEN OnlineSecurity = 'Yes' THEN 1.0 ELSE 0.0 END, CASE WHEN OnlineBackup = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN OnlineBackup = 'No internet service' THEN 1.0 ELSE 0.0 END, CASE WHEN OnlineBackup = 'Yes' THEN 1.0 ELSE 0.0 END, CASE WHEN DeviceProtection = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN DeviceProtection = 'No internet service' THEN 1.0 ELSE 0.0 END, CASE WHEN DeviceProtection = 'Yes' THEN 1.0 ELSE 0.0 END, CASE WHEN TechSupport = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN TechSupport = 'No internet service' THEN 1.0 ELSE 0.0 END, CASE WHEN TechSupport = 'Yes' THEN 1.0 ELSE 0.0 END, CASE WHEN StreamingTV = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN StreamingTV = 'No internet service' THEN 1.0 ELSE 0.0 END, CASE WHEN StreamingTV = 'Yes' THEN 1.0 ELSE 0.0 END, CASE WHEN StreamingMovies = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN StreamingMovies = 'No internet service' THEN 1.0 ELSE 0.0 END, CASE WHEN StreamingMovies = 'Yes' THEN 1.0 ELSE 0.0 END, CASE WHEN Contract = 'Month-to-month' THEN 1.0 ELSE 0.0 END, CASE WHEN Contract = 'One year' THEN 1.0 ELSE 0.0 END, CASE WHEN Contract = 'Two year' THEN 1.0 ELSE 0.0 END, CASE WHEN PaperlessBilling = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN PaperlessBilling = 'Yes' THEN 1.0 ELSE 0.0 END, CASE WHEN PaymentMethod = 'Bank transfer (automatic)' THEN 1.0 ELSE 0.0 END, CASE WHEN PaymentMethod = 'Credit card (automatic)' THEN 1.0 ELSE 0.0 END, CASE WHEN PaymentMethod = 'Electronic check' THEN 1.0 ELSE 0.0 END, CASE WHEN PaymentMethod = 'Mailed check' THEN 1.0 ELSE 0.0 END] AS features
FROM checked WHERE len(reasons) = 0
