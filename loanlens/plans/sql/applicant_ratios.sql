SELECT SK_ID_CURR,
       AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0) AS credit_to_income,
       AMT_ANNUITY / NULLIF(AMT_INCOME_TOTAL, 0) AS annuity_to_income,
       -CAST(DAYS_BIRTH AS DOUBLE) / 365.25 AS age_years,
       CASE WHEN DAYS_EMPLOYED <> 365243 THEN -CAST(DAYS_EMPLOYED AS DOUBLE) / 365.25 END AS employed_years
FROM loan_applications
