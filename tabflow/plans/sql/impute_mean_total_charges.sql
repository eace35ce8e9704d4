-- Missing or unparsable TotalCharges replaced by the mean of the parsed values.
WITH p AS (
  SELECT customerID, extracted_at, CASE WHEN regexp_matches(trim(TotalCharges), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS tc FROM subscribers
), m AS (SELECT avg(tc) AS mean_tc FROM p)
SELECT customerID, extracted_at, coalesce(tc, mean_tc) AS total_charges,
  (tc IS NULL AND mean_tc IS NOT NULL) AS imputed
FROM p, m
