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
)
SELECT header, file_name, section FROM sections
