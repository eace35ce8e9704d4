-- TotalCharges text parsed as a plain decimal number, else NULL.
SELECT customerID, extracted_at, TotalCharges,
  CASE WHEN regexp_matches(trim(TotalCharges), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS total_charges
FROM subscribers
