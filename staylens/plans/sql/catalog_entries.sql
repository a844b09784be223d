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
)
SELECT fmt, drgver, line_no, code, label FROM entries
