WITH r AS (
  SELECT CAST(date_trunc('month', RECEIVED_TS) AS DATE) AS month, epoch_us(RECEIVED_TS) - epoch_us(PAYMENT_TS) AS delay
  FROM installments_payments WHERE PAYMENT_TS IS NOT NULL
)
SELECT month, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE delay > 86400000000) AS late_1d,
       COUNT(*) FILTER (WHERE delay > 7 * 86400000000) AS late_7d,
       MAX(delay) / 3600000000.0 AS max_delay_hours
FROM r GROUP BY 1
