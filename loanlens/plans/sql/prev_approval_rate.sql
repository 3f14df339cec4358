WITH latest AS (SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_APPLICATION, AMT_CREDIT, AMT_ANNUITY, NAME_CASH_LOAN_PURPOSE, WEEKDAY_APPR_PROCESS_START, NAME_CONTRACT_STATUS, DAYS_DECISION, CNT_PAYMENT, APPLICATION_TS, LAST_UPDATE_TS FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY LAST_UPDATE_TS DESC) AS rn FROM previous_application) WHERE rn = 1)
SELECT SK_ID_CURR,
       COUNT(*) AS applications,
       COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS approved,
       COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS refused,
       CAST(COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) / COUNT(*) AS approval_rate
FROM latest WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
