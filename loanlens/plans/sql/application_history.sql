WITH v AS (SELECT DISTINCT SK_ID_PREV, LAST_UPDATE_TS, SK_ID_CURR, NAME_CONTRACT_STATUS FROM previous_application)
SELECT SK_ID_PREV, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, SK_ID_CURR, NAME_CONTRACT_STATUS,
       LAG(NAME_CONTRACT_STATUS) OVER w AS previous_status, LAST_UPDATE_TS AS valid_from, LEAD(LAST_UPDATE_TS) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY SK_ID_PREV ORDER BY LAST_UPDATE_TS)
