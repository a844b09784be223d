WITH s AS (SELECT DISTINCT * FROM stays),
pairs AS (
  SELECT a.key_nrd, b.key_nrd AS readmit_key_nrd, a.hosp_nrd AS a_hosp, b.hosp_nrd AS b_hosp,
         a.drgver AS a_drgver, a.drg AS a_drg, b.drg AS b_drg,
         CAST(CAST(b.nrd_daystoevent AS BIGINT) - a.nrd_daystoevent - a.los AS INTEGER) AS gap
  FROM s a JOIN s b ON a.nrd_visitlink = b.nrd_visitlink
  WHERE b.nrd_daystoevent > a.nrd_daystoevent
    AND (CAST(b.nrd_daystoevent AS BIGINT) - a.nrd_daystoevent - a.los) BETWEEN 1 AND 30
    AND a.key_nrd <> b.key_nrd AND a.died <> 1 AND b.elective <> 1
),
t AS (SELECT a_drgver AS drgver, CASE WHEN length(a_drg) IN (1, 2) THEN lpad(a_drg, 3, '0') ELSE a_drg END AS from_drg, CASE WHEN length(b_drg) IN (1, 2) THEN lpad(b_drg, 3, '0') ELSE b_drg END AS to_drg, COUNT(*) AS pairs
      FROM pairs GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY pairs DESC, drgver ASC NULLS LAST, from_drg ASC NULLS LAST,
                                 to_drg ASC NULLS LAST) AS INTEGER) AS rank,
         drgver, from_drg, to_drg, pairs
  FROM t) WHERE rank <= 100
