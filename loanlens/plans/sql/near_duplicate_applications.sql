WITH latest AS (SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_APPLICATION, AMT_CREDIT, AMT_ANNUITY, NAME_CASH_LOAN_PURPOSE, WEEKDAY_APPR_PROCESS_START, NAME_CONTRACT_STATUS, DAYS_DECISION, CNT_PAYMENT, APPLICATION_TS, LAST_UPDATE_TS FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY LAST_UPDATE_TS DESC) AS rn FROM previous_application) WHERE rn = 1),
r AS (SELECT * FROM latest WHERE SK_ID_CURR IS NOT NULL)
SELECT a.SK_ID_PREV AS prev_a, b.SK_ID_PREV AS prev_b, a.SK_ID_CURR,
       CAST(abs(epoch_us(b.APPLICATION_TS) - epoch_us(a.APPLICATION_TS)) // 1000000 AS BIGINT) AS gap_seconds
FROM r a JOIN r b
  ON a.SK_ID_CURR = b.SK_ID_CURR AND a.NAME_CONTRACT_TYPE = b.NAME_CONTRACT_TYPE
 AND a.AMT_APPLICATION = b.AMT_APPLICATION AND a.SK_ID_PREV < b.SK_ID_PREV
WHERE abs(epoch_us(b.APPLICATION_TS) - epoch_us(a.APPLICATION_TS)) <= 86400000000
