WITH v AS (SELECT *, COUNT(*) AS n FROM stays GROUP BY ALL)
SELECT key_nrd, CAST(SUM(n) AS BIGINT) AS copies, CASE WHEN COUNT(*) = 1 THEN 1 ELSE 0 END AS identical
FROM v GROUP BY key_nrd HAVING SUM(n) > 1
