SELECT REGION_NAME, COUNT(*) AS applicants, AVG(CREDIT_SCORE) AS avg_credit_score FROM loan_applications GROUP BY 1
