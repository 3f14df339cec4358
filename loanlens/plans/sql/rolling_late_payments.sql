WITH d AS (SELECT DISTINCT * FROM installments_payments WHERE SK_ID_CURR IS NOT NULL AND PAYMENT_TS IS NOT NULL),
p AS (SELECT DISTINCT SK_ID_CURR, PAYMENT_TS FROM d)
SELECT p.SK_ID_CURR, p.PAYMENT_TS, COUNT(*) AS payments_90d,
       COUNT(*) FILTER (WHERE d.DAYS_ENTRY_PAYMENT > d.DAYS_INSTALMENT) AS late_90d
FROM p JOIN d ON d.SK_ID_CURR = p.SK_ID_CURR
 AND d.PAYMENT_TS > p.PAYMENT_TS - INTERVAL 90 DAY AND d.PAYMENT_TS <= p.PAYMENT_TS
GROUP BY 1, 2
