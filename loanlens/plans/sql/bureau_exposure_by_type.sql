SELECT SK_ID_CURR, COUNT(*) AS active_credits,
       SUM(AMT_CREDIT_SUM_DEBT) FILTER (WHERE CREDIT_TYPE = 'Consumer credit') AS debt_consumer,
       SUM(AMT_CREDIT_SUM_DEBT) FILTER (WHERE CREDIT_TYPE = 'Credit card') AS debt_card,
       SUM(AMT_CREDIT_SUM_DEBT) FILTER (WHERE CREDIT_TYPE = 'Car loan') AS debt_car,
       SUM(AMT_CREDIT_SUM_DEBT) FILTER (WHERE CREDIT_TYPE = 'Mortgage') AS debt_mortgage,
       SUM(AMT_CREDIT_SUM_DEBT) FILTER (WHERE CREDIT_TYPE IS NULL OR CREDIT_TYPE NOT IN ('Consumer credit', 'Credit card', 'Car loan', 'Mortgage')) AS debt_other
FROM bureau WHERE SK_ID_CURR IS NOT NULL AND CREDIT_ACTIVE = 'Active' GROUP BY 1
