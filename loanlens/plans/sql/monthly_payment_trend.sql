WITH m AS (
  SELECT CAST(date_trunc('month', PAYMENT_TS) AS DATE) AS month, COUNT(*) AS payments, SUM(AMT_PAYMENT) AS total
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL AND PAYMENT_TS IS NOT NULL GROUP BY 1
)
SELECT month, payments, total, total - LAG(total) OVER (ORDER BY month) AS change FROM m
