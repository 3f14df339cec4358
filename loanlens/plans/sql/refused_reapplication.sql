WITH latest AS (SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_APPLICATION, AMT_CREDIT, AMT_ANNUITY, NAME_CASH_LOAN_PURPOSE, WEEKDAY_APPR_PROCESS_START, NAME_CONTRACT_STATUS, DAYS_DECISION, CNT_PAYMENT, APPLICATION_TS, LAST_UPDATE_TS FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY LAST_UPDATE_TS DESC) AS rn FROM previous_application) WHERE rn = 1),
r AS (SELECT * FROM latest WHERE SK_ID_CURR IS NOT NULL),
flags AS (
  SELECT a.SK_ID_PREV, a.SK_ID_CURR,
         EXISTS (SELECT 1 FROM r b WHERE b.SK_ID_CURR = a.SK_ID_CURR AND b.SK_ID_PREV <> a.SK_ID_PREV
                 AND b.APPLICATION_TS > a.APPLICATION_TS
                 AND b.APPLICATION_TS <= a.APPLICATION_TS + INTERVAL 720 HOUR) AS followed
  FROM r a WHERE a.NAME_CONTRACT_STATUS = 'Refused'
)
SELECT SK_ID_CURR, COUNT(*) AS refusals, COUNT(*) FILTER (WHERE followed) AS followed_within_30d
FROM flags GROUP BY 1
