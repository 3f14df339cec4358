WITH t AS (
  SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance
  WHERE SK_ID_BUREAU IS NOT NULL AND MONTHS_BALANCE IS NOT NULL AND STATUS IS NOT NULL
), c AS (
  SELECT a.STATUS AS from_status, b.STATUS AS to_status, COUNT(*) AS transitions
  FROM t a JOIN t b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
  GROUP BY 1, 2
)
SELECT from_status, to_status, transitions, transitions / SUM(transitions) OVER (PARTITION BY from_status) AS share FROM c
