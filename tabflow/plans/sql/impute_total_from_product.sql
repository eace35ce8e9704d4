-- Missing or unparsable TotalCharges replaced by MonthlyCharges * tenure.
WITH p AS (
  SELECT customerID, extracted_at, CASE WHEN regexp_matches(trim(TotalCharges), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS tc,
    CASE WHEN isnan(MonthlyCharges * tenure) THEN NULL ELSE MonthlyCharges * tenure END AS product
  FROM subscribers
)
SELECT customerID, extracted_at, coalesce(tc, product) AS total_charges,
  (tc IS NULL AND product IS NOT NULL) AS imputed
FROM p
