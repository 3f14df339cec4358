WITH i AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, COALESCE(BOOL_OR(DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT), false) AS late
  FROM installments_payments GROUP BY 1, 2
), l AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER - ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY NUM_INSTALMENT_NUMBER) AS island
  FROM i WHERE late
), runs AS (
  SELECT SK_ID_PREV, MAX(n) AS longest FROM (SELECT SK_ID_PREV, island, COUNT(*) AS n FROM l GROUP BY 1, 2) GROUP BY 1
)
SELECT i.SK_ID_PREV, COUNT(*) AS instalments, CAST(COALESCE(MAX(runs.longest), 0) AS INTEGER) AS longest_late_streak
FROM i LEFT JOIN runs ON i.SK_ID_PREV = runs.SK_ID_PREV GROUP BY 1
