SELECT SK_ID_CURR, COUNT(*) AS payments,
       AVG(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN 1.0 ELSE 0.0 END) AS late_share,
       AVG(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT >= 30 THEN 1.0 ELSE 0.0 END) AS late30_share
FROM installments_payments
WHERE SK_ID_CURR IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL
GROUP BY 1
