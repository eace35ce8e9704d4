-- Row and column counts, distinct customers and the five smallest customer ids.
SELECT count(*) AS n_rows, 22 AS n_columns, count(DISTINCT customerID) AS n_customers,
  (SELECT list(customerID ORDER BY customerID) FROM (SELECT DISTINCT customerID FROM subscribers ORDER BY customerID LIMIT 5)) AS first_ids
FROM subscribers
