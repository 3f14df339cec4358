SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, CNT_INSTALMENT_FUTURE, NAME_CONTRACT_STATUS, SK_DPD FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE DESC) AS rn FROM pos_cash_balance
) WHERE rn = 1
