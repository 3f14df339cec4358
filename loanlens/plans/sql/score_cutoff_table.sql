WITH s AS (SELECT CREDIT_SCORE, TARGET FROM loan_applications WHERE CREDIT_SCORE IS NOT NULL),
c AS (SELECT DISTINCT CREDIT_SCORE AS cutoff FROM s)
SELECT cutoff, COUNT(*) AS accepted, COUNT(*) / (SELECT COUNT(*) FROM s) AS acceptance_rate, COUNT(TARGET) AS labeled,
       COUNT(*) FILTER (WHERE TARGET = 1) AS defaults, COUNT(*) FILTER (WHERE TARGET = 1) / NULLIF(COUNT(TARGET), 0) AS default_rate
FROM c JOIN s ON CREDIT_SCORE >= cutoff GROUP BY 1
