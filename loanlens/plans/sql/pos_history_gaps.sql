SELECT SK_ID_PREV, CAST(MIN(MONTHS_BALANCE) AS INTEGER) AS first_month, CAST(MAX(MONTHS_BALANCE) AS INTEGER) AS last_month,
       COUNT(DISTINCT MONTHS_BALANCE) AS months_reported,
       CAST(MAX(MONTHS_BALANCE) - MIN(MONTHS_BALANCE) + 1 - COUNT(DISTINCT MONTHS_BALANCE) AS BIGINT) AS missing_months
FROM pos_cash_balance GROUP BY 1
