WITH l AS (SELECT * FROM loan_applications WHERE TARGET IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY AMT_INCOME_TOTAL NULLS LAST, SK_ID_CURR) AS r, COUNT(*) OVER () AS n FROM l)
SELECT CAST(FLOOR(10 * (r - 1) / n) + 1 AS INTEGER) AS decile, COUNT(*) AS applicants,
       MIN(AMT_INCOME_TOTAL) AS min_income, MAX(AMT_INCOME_TOTAL) AS max_income,
       COUNT(*) FILTER (WHERE TARGET = 1) AS defaults, CAST(COUNT(*) FILTER (WHERE TARGET = 1) AS DOUBLE) / COUNT(*) AS default_rate
FROM r GROUP BY 1
