WITH sev_lines AS (
  SELECT CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS body
  FROM severity_lines
),
sev_split AS (SELECT body, string_split(body, ',') AS f FROM sev_lines),
severity AS (
  SELECT TRY_CAST(NULLIF(f[1], '') AS BIGINT) AS aprdrg,
         TRY_CAST(NULLIF(f[2], '') AS BIGINT) AS aprdrg_risk_mortality,
         TRY_CAST(NULLIF(f[3], '') AS BIGINT) AS aprdrg_severity,
         TRY_CAST(NULLIF(f[4], '') AS BIGINT) AS hosp_nrd,
         TRY_CAST(NULLIF(f[5], '') AS BIGINT) AS key_nrd
  FROM sev_split
  WHERE len(f) = 5
    AND list_bool_and(list_transform(f, lambda x: x = '' OR (regexp_full_match(x, '-?[0-9]+')
                                                        AND TRY_CAST(x AS BIGINT) IS NOT NULL)))
),
core AS (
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
),
cohort AS (SELECT * FROM core WHERE dmonth NOT IN (1, 12) AND died = 0),
v AS (SELECT DISTINCT key_nrd, aprdrg_severity FROM severity WHERE aprdrg_severity IS NOT NULL)
SELECT v.aprdrg_severity, COUNT(*) AS cohort_stays, CAST(SUM(c.target) AS BIGINT) AS readmitted, SUM(c.target) / COUNT(*) AS rate
FROM cohort c LEFT JOIN v ON c.key_nrd = v.key_nrd GROUP BY 1
