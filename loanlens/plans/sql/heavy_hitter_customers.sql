WITH c AS (SELECT SK_ID_CURR, COUNT(*) AS rows FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rows DESC, SK_ID_CURR) AS rnk, SUM(rows) OVER () AS total FROM c)
SELECT CAST(rnk AS INTEGER) AS rank, SK_ID_CURR, rows, rows / total AS share FROM r WHERE rnk <= 20
