WITH h(header) AS (VALUES
  ('Value DRGv33f /* DRG - version 33 */'),
  ('Value DRGv34f /* DRG - version 34 */'),
  ('Value DRG33MSF /* DRG - version 33 to Medical/Surgical Flag */'),
  ('Value DRG34MSF /* DRG - version 34 to Medical/Surgical Flag */'),
  ('Value MDCv33f /* MDC - version 33 */'),
  ('Value MDCv34f /* MDC - version 34 */')
),
sections AS (
  SELECT h.header, c.file_name,
         split_part(substr(c.body, strpos(c.body, h.header)), ';', 1) AS section
  FROM code_catalog c JOIN h ON strpos(c.body, h.header) > 0
),
lines AS (
  SELECT header,
         unnest(string_split(section, chr(10))) AS line,
         generate_subscripts(string_split(section, chr(10)), 1) AS line_no
  FROM sections
),
entries AS (
  SELECT regexp_extract(header, '^Value\s+(\S+)', 1) AS fmt,
         regexp_extract(header, 'version\s+(\d+)', 1) AS drgver,
         CAST(line_no AS INTEGER) AS line_no,
         regexp_replace(replace(split_part(line, ' = ', 1), '''', ''), '^\s+|\s+$', '', 'g') AS code,
         regexp_replace(replace(substr(line, strpos(line, ' = ') + 3), '''', ''), '^\s+|\s+$', '', 'g') AS label
  FROM lines
  WHERE contains(line, ' = ')
),
names AS (
  SELECT drgver,
         CASE WHEN code = '.' OR length(code) >= 3 THEN code
              WHEN substr(code, 1, 1) IN ('-', '+') THEN substr(code, 1, 1) || lpad(substr(code, 2), 2, '0')
              ELSE lpad(code, 3, '0') END AS drg,
         regexp_replace(regexp_replace(label, '[ 0-9.]+:', '', 'g'), '^\s+|\s+$', '', 'g') AS name
  FROM entries WHERE fmt IN ('DRGv33f', 'DRGv34f')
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
r AS (SELECT drgver, drg, COUNT(*) AS cohort_stays, CAST(SUM(target) AS BIGINT) AS readmitted, SUM(target) / COUNT(*) AS rate FROM cohort GROUP BY drgver, drg),
n AS (SELECT drgver, drg, min(name) AS drg_name FROM names GROUP BY drgver, drg)
SELECT r.drgver, r.drg, n.drg_name, r.cohort_stays, r.readmitted, r.rate
FROM r LEFT JOIN n ON r.drgver = n.drgver AND r.drg = n.drg
