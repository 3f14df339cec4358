WITH m AS (SELECT DISTINCT ON (SK_ID_PREV, MONTHS_BALANCE) SK_ID_PREV, MONTHS_BALANCE, AMT_BALANCE FROM credit_card_balance),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE DESC) AS recency FROM m),
k AS (SELECT * FROM r WHERE recency <= 6)
SELECT SK_ID_PREV, CAST(COUNT(*) AS INTEGER) AS months_used,
       arg_min_null(AMT_BALANCE, MONTHS_BALANCE) AS first_balance, arg_max_null(AMT_BALANCE, MONTHS_BALANCE) AS last_balance,
       arg_max_null(AMT_BALANCE, MONTHS_BALANCE) - arg_min_null(AMT_BALANCE, MONTHS_BALANCE) AS balance_change,
       AVG(AMT_BALANCE) AS avg_balance
FROM k GROUP BY 1
