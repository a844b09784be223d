WITH s AS (SELECT DISTINCT * FROM stays)
SELECT hosp_nrd, COUNT(*) AS stays FROM s
WHERE hosp_nrd NOT IN (SELECT hosp_nrd FROM hospitals) GROUP BY hosp_nrd
