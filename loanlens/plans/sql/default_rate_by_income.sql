SELECT NAME_INCOME_TYPE, COUNT(*) AS applicants, COUNT(TARGET) AS labeled,
       COUNT(*) FILTER (WHERE TARGET = 1) AS defaults,
       CAST(COUNT(*) FILTER (WHERE TARGET = 1) AS DOUBLE) / NULLIF(COUNT(TARGET), 0) AS default_rate
FROM loan_applications GROUP BY 1
