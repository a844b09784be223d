WITH s AS (SELECT DISTINCT * FROM stays),
pairs AS (
  SELECT DISTINCT a.key_nrd
  FROM s a
  JOIN s b ON a.nrd_visitlink = b.nrd_visitlink
  WHERE b.nrd_daystoevent > a.nrd_daystoevent
    AND (CAST(b.nrd_daystoevent AS BIGINT) - a.nrd_daystoevent - a.los) BETWEEN 1 AND 30
    AND a.key_nrd <> b.key_nrd AND a.died <> 1 AND b.elective <> 1
),
cohort AS (
  SELECT s.hosp_nrd, CASE WHEN p.key_nrd IS NULL THEN 0 ELSE 1 END AS target
  FROM s LEFT JOIN pairs p ON s.key_nrd = p.key_nrd
  WHERE s.key_nrd IS NOT NULL AND s.dmonth NOT IN (1, 12) AND s.died = 0
)
SELECT hosp_nrd, COUNT(*) AS cohort_stays, CAST(SUM(target) AS BIGINT) AS readmitted,
       SUM(target) / COUNT(*) AS rate
FROM cohort GROUP BY hosp_nrd
