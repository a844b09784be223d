WITH s AS (SELECT DISTINCT * FROM stays),
pairs AS (
  SELECT a.key_nrd, b.key_nrd AS readmit_key_nrd, a.hosp_nrd AS a_hosp, b.hosp_nrd AS b_hosp,
         a.drgver AS a_drgver, a.drg AS a_drg, b.drg AS b_drg,
         CAST(CAST(b.nrd_daystoevent AS BIGINT) - a.nrd_daystoevent - a.los AS INTEGER) AS gap
  FROM s a JOIN s b ON a.nrd_visitlink = b.nrd_visitlink
  WHERE b.nrd_daystoevent > a.nrd_daystoevent
    AND (CAST(b.nrd_daystoevent AS BIGINT) - a.nrd_daystoevent - a.los) BETWEEN 1 AND 30
    AND a.key_nrd <> b.key_nrd AND a.died <> 1 AND b.elective <> 1
)
SELECT gap, COUNT(*) AS stays FROM (SELECT key_nrd, min(gap) AS gap FROM pairs GROUP BY key_nrd) GROUP BY gap
