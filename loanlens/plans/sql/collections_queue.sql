WITH latest AS (
  SELECT SK_ID_CURR, SK_DPD FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE DESC) AS rn FROM pos_cash_balance
  ) WHERE rn = 1
  UNION ALL
  SELECT SK_ID_CURR, SK_DPD FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE DESC) AS rn FROM credit_card_balance
  ) WHERE rn = 1
), arrears AS (
  SELECT SK_ID_CURR, COUNT(*) AS loans_in_arrears, CAST(MAX(SK_DPD) AS INTEGER) AS worst_dpd
  FROM latest WHERE SK_DPD > 30 GROUP BY 1
), paid AS (
  SELECT SK_ID_CURR, MAX(PAYMENT_TS) AS last_payment_ts FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
)
SELECT a.SK_ID_CURR, a.loans_in_arrears, a.worst_dpd, p.last_payment_ts
FROM arrears a LEFT JOIN paid p ON a.SK_ID_CURR = p.SK_ID_CURR
