WITH l AS (
  SELECT SK_ID_CURR, AVG(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS avg_days_late
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
), k AS (SELECT * FROM l WHERE avg_days_late IS NOT NULL), n AS (SELECT COUNT(*) AS n FROM k)
SELECT SK_ID_CURR, avg_days_late,
       CASE WHEN n > 1 THEN CAST(RANK() OVER (ORDER BY avg_days_late) - 1 AS DOUBLE) / (n - 1) ELSE 0.0 END AS pct_rank
FROM k, n
