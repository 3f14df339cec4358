SELECT SK_ID_BUREAU, CAST(MIN(MONTHS_BALANCE) AS INTEGER) AS first_severe_month, COUNT(DISTINCT MONTHS_BALANCE) AS severe_months
FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL AND STATUS = '5' GROUP BY 1
