WITH core AS (
  SELECT s.* REPLACE (CASE WHEN length(s.drg) IN (1, 2) THEN lpad(s.drg, 3, '0') ELSE s.drg END AS drg),
         CASE WHEN p.key_nrd IS NULL THEN 0 ELSE 1 END AS target
  FROM (SELECT DISTINCT * FROM stays WHERE key_nrd IS NOT NULL) s
  LEFT JOIN (
    SELECT DISTINCT a.key_nrd
    FROM (SELECT DISTINCT * FROM stays) a
    JOIN (SELECT DISTINCT * FROM stays) b ON a.nrd_visitlink = b.nrd_visitlink
    WHERE b.nrd_daystoevent > a.nrd_daystoevent
      AND (CAST(b.nrd_daystoevent AS BIGINT) - a.nrd_daystoevent - a.los) BETWEEN 1 AND 30
      AND a.key_nrd <> b.key_nrd AND a.died <> 1 AND b.elective <> 1
  ) p ON s.key_nrd = p.key_nrd
)
SELECT key_nrd, hosp_nrd, dmonth, target FROM core WHERE dmonth NOT IN (1, 12) AND died = 0
