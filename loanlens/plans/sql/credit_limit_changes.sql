WITH m AS (SELECT DISTINCT ON (SK_ID_PREV, MONTHS_BALANCE) SK_ID_PREV, MONTHS_BALANCE, AMT_CREDIT_LIMIT_ACTUAL FROM credit_card_balance),
l AS (SELECT *, LAG(AMT_CREDIT_LIMIT_ACTUAL) OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE) AS prev_limit FROM m)
SELECT SK_ID_PREV, COUNT(*) FILTER (WHERE prev_limit IS NOT NULL AND prev_limit <> AMT_CREDIT_LIMIT_ACTUAL) AS limit_changes,
       MIN(AMT_CREDIT_LIMIT_ACTUAL) AS min_limit, MAX(AMT_CREDIT_LIMIT_ACTUAL) AS max_limit
FROM l GROUP BY 1
