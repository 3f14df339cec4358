SELECT SK_ID_BUREAU,
       MAX(CASE WHEN STATUS IN ('0', '1', '2', '3', '4', '5') THEN STATUS END) AS worst_status,
       COUNT(DISTINCT MONTHS_BALANCE) AS months_reported
FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY 1
