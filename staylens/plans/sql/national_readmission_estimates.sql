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
weighted AS (
  SELECT i10_dx1, nrd_stratum, hosp_nrd, target, CAST(discwt AS DOUBLE) AS w
  FROM cohort WHERE regexp_full_match(discwt, '[0-9]+[.]?[0-9]*|[.][0-9]+') AND CAST(discwt AS DOUBLE) > 0
),
totals AS (
  SELECT i10_dx1, count(*) AS stays, sum(w) AS est_stays, sum(w * target) AS est_readmitted
  FROM weighted GROUP BY i10_dx1
),
hospitals AS (SELECT DISTINCT nrd_stratum, hosp_nrd FROM weighted),
-- Every hospital of the sample has a value for every diagnosis.
deviations AS (
  SELECT t.i10_dx1, h.nrd_stratum, h.hosp_nrd, coalesce(sum(w.w * (w.target - t.est_readmitted / t.est_stays)), 0) AS z
  FROM totals t CROSS JOIN hospitals h
  LEFT JOIN weighted w ON w.i10_dx1 IS NOT DISTINCT FROM t.i10_dx1
    AND w.nrd_stratum = h.nrd_stratum AND w.hosp_nrd = h.hosp_nrd
  GROUP BY t.i10_dx1, h.nrd_stratum, h.hosp_nrd
),
strata AS (
  SELECT i10_dx1, nrd_stratum, count(*) * coalesce(var_samp(z), 0) AS v FROM deviations GROUP BY i10_dx1, nrd_stratum
),
errors AS (SELECT i10_dx1, sqrt(sum(v)) AS error FROM strata GROUP BY i10_dx1)
SELECT t.i10_dx1, t.stays, t.est_stays, t.est_readmitted, t.est_readmitted / t.est_stays AS rate,
       CASE WHEN e.error / t.est_stays < 1e-9 THEN 0 ELSE e.error / t.est_stays END AS rate_se
FROM totals t JOIN errors e ON t.i10_dx1 IS NOT DISTINCT FROM e.i10_dx1
