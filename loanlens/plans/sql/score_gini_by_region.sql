WITH l AS (SELECT REGION_NAME, CREDIT_SCORE, TARGET FROM loan_applications WHERE TARGET IS NOT NULL AND CREDIT_SCORE IS NOT NULL),
s AS (SELECT REGION_NAME, COUNT(*) AS labeled, COUNT(*) FILTER (WHERE TARGET = 1) AS defaults, COUNT(*) FILTER (WHERE TARGET = 0) AS goods FROM l GROUP BY 1),
w AS (
  SELECT d.REGION_NAME,
         SUM(CASE WHEN d.CREDIT_SCORE < g.CREDIT_SCORE THEN 1.0 WHEN d.CREDIT_SCORE = g.CREDIT_SCORE THEN 0.5 ELSE 0.0 END) AS wins
  FROM l d JOIN l g ON d.REGION_NAME IS NOT DISTINCT FROM g.REGION_NAME AND d.TARGET = 1 AND g.TARGET = 0
  GROUP BY 1
)
SELECT s.REGION_NAME, s.labeled, s.defaults,
       CASE WHEN s.defaults > 0 AND s.goods > 0 THEN w.wins / (s.defaults * s.goods) END AS auc,
       CASE WHEN s.defaults > 0 AND s.goods > 0 THEN 2 * w.wins / (s.defaults * s.goods) - 1 END AS gini
FROM s LEFT JOIN w ON s.REGION_NAME IS NOT DISTINCT FROM w.REGION_NAME
