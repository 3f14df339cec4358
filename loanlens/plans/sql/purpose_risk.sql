WITH lateness AS (
  SELECT SK_ID_CURR, AVG(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS avg_days_late
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
)
SELECT p.NAME_CASH_LOAN_PURPOSE, AVG(l.avg_days_late) AS avg_avg_days_late
FROM previous_application p JOIN lateness l ON p.SK_ID_CURR = l.SK_ID_CURR
GROUP BY 1
