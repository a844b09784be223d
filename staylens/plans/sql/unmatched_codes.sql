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
s AS (SELECT DISTINCT * FROM stays),
msfk AS (SELECT DISTINCT drgver, code AS drg FROM entries WHERE fmt IN ('DRG33MSF', 'DRG34MSF')),
mdck AS (SELECT DISTINCT drgver, code AS mdc FROM entries WHERE fmt IN ('MDCv33f', 'MDCv34f')),
c AS (SELECT drgver, CASE WHEN length(drg) IN (1, 2) THEN lpad(drg, 3, '0') ELSE drg END AS drg, mdc FROM s)
SELECT 'drg_names' AS lookup, drgver, drg AS code, COUNT(*) AS stays FROM c
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.drgver = c.drgver AND n.drg = c.drg) GROUP BY 1, 2, 3
UNION ALL
SELECT 'drg_msf', drgver, drg, COUNT(*) FROM c
WHERE NOT EXISTS (SELECT 1 FROM msfk n WHERE n.drgver = c.drgver AND n.drg = c.drg) GROUP BY 1, 2, 3
UNION ALL
SELECT 'mdc_names', drgver, mdc, COUNT(*) FROM c
WHERE NOT EXISTS (SELECT 1 FROM mdck n WHERE n.drgver = c.drgver AND n.mdc = c.mdc) GROUP BY 1, 2, 3
