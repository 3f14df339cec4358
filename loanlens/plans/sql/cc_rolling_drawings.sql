WITH m AS (SELECT DISTINCT ON (SK_ID_PREV, MONTHS_BALANCE) SK_ID_PREV, MONTHS_BALANCE, AMT_DRAWINGS_CURRENT FROM credit_card_balance)
SELECT SK_ID_PREV, MONTHS_BALANCE,
       SUM(AMT_DRAWINGS_CURRENT) OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS drawings_3m
FROM m
