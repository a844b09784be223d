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
  SELECT s.*, CASE WHEN p.key_nrd IS NULL THEN 0 ELSE 1 END AS target
  FROM s LEFT JOIN pairs p ON s.key_nrd = p.key_nrd
  WHERE s.key_nrd IS NOT NULL AND s.dmonth NOT IN (1, 12) AND s.died = 0
),
grouped AS (
  SELECT *, CASE WHEN length(drg) < 3 THEN lpad(drg, 3, '0') ELSE drg END AS padded FROM cohort
),
risks AS (SELECT drgver, padded, avg(target) AS risk FROM grouped GROUP BY drgver, padded)
SELECT g.hosp_nrd, count(*) AS cohort_stays, CAST(sum(g.target) AS BIGINT) AS observed, sum(r.risk) AS expected,
       CASE WHEN sum(r.risk) <> 0 THEN sum(g.target) / sum(r.risk) END AS ratio
FROM grouped g JOIN risks r ON g.drgver = r.drgver AND g.padded IS NOT DISTINCT FROM r.padded
GROUP BY g.hosp_nrd
