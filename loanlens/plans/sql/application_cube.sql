WITH latest AS (SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_APPLICATION, AMT_CREDIT, AMT_ANNUITY, NAME_CASH_LOAN_PURPOSE, WEEKDAY_APPR_PROCESS_START, NAME_CONTRACT_STATUS, DAYS_DECISION, CNT_PAYMENT, APPLICATION_TS, LAST_UPDATE_TS FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY LAST_UPDATE_TS DESC) AS rn FROM previous_application) WHERE rn = 1)
SELECT NAME_CONTRACT_TYPE, NAME_CONTRACT_STATUS, WEEKDAY_APPR_PROCESS_START,
       CAST(GROUPING(NAME_CONTRACT_TYPE, NAME_CONTRACT_STATUS, WEEKDAY_APPR_PROCESS_START) AS INTEGER) AS level,
       COUNT(*) AS applications, SUM(AMT_APPLICATION) AS total_requested
FROM latest
GROUP BY CUBE (NAME_CONTRACT_TYPE, NAME_CONTRACT_STATUS, WEEKDAY_APPR_PROCESS_START)
