WITH s AS (SELECT DISTINCT * FROM stays),
pairs AS (
  SELECT a.key_nrd
  FROM s a
  JOIN s b ON a.nrd_visitlink = b.nrd_visitlink
  WHERE b.nrd_daystoevent > a.nrd_daystoevent
    AND (CAST(b.nrd_daystoevent AS BIGINT) - a.nrd_daystoevent - a.los) BETWEEN 1 AND 30
    AND a.key_nrd <> b.key_nrd AND a.died <> 1 AND b.elective <> 1
)
SELECT DISTINCT s.key_nrd,
       CAST(CASE WHEN p.key_nrd IS NULL THEN 0 ELSE 1 END AS INTEGER) AS target
FROM s LEFT JOIN (SELECT DISTINCT key_nrd FROM pairs) p ON s.key_nrd = p.key_nrd
WHERE s.key_nrd IS NOT NULL
