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
mdcn AS (
  SELECT drgver, code AS mdc,
         regexp_replace(regexp_replace(label, '[ 0-9.]+:', '', 'g'), '^\s+|\s+$', '', 'g') AS name
  FROM entries WHERE fmt IN ('MDCv33f', 'MDCv34f')
),
short_names(name, short) AS (VALUES
  ('PRINCIPAL DX CANNOT BE ASSIGNED TO MDC', 'NOT ASSIGNED'),
  ('DISEASES & DISORDERS OF THE NERVOUS SYSTEM', 'NERVOUS'),
  ('DISEASES & DISORDERS OF THE EYE', 'EYE'),
  ('DISEASES & DISORDERS OF THE EAR, NOSE, MOUTH & THROAT', 'ENTM'),
  ('DISEASES & DISORDERS OF THE RESPIRATORY SYSTEM', 'RESPIRATORY'),
  ('DISEASES & DISORDERS OF THE CIRCULATORY SYSTEM', 'CIRCULATORY'),
  ('DISEASES & DISORDERS OF THE DIGESTIVE SYSTEM', 'DIGESTIVE'),
  ('DISEASES & DISORDERS OF THE HEPATOBILIARY SYSTEM & PANCREAS', 'HEPATOBILIARY'),
  ('DISEASES & DISORDERS OF THE MUSCULOSKELETAL SYSTEM & CONN TISSUE', 'MUSCULOSKELETAL'),
  ('DISEASES & DISORDERS OF THE SKIN, SUBCUTANEOUS TISSUE & BREAST', 'SKIN'),
  ('ENDOCRINE, NUTRITIONAL & METABOLIC DISEASES & DISORDERS', 'ENDOCRINE'),
  ('DISEASES & DISORDERS OF THE KIDNEY & URINARY TRACT', 'KIDNEY & URINARY'),
  ('DISEASES & DISORDERS OF THE MALE REPRODUCTIVE SYSTEM', 'MALE REPRO'),
  ('DISEASES & DISORDERS OF THE FEMALE REPRODUCTIVE SYSTEM', 'FEMALE REPRO'),
  ('PREGNANCY, CHILDBIRTH & THE PUERPERIUM', 'PREGNANCY'),
  ('NEWBORNS & OTHER NEONATES WITH CONDTN ORIG IN PERINATAL PERIOD', 'NEWBORNS'),
  ('DISEASES & DISORDERS OF BLOOD, BLOOD FORMING ORGANS, IMMUNOLOG DISORD', 'BLOOD'),
  ('MYELOPROLIFERATIVE DISEASES & DISORDERS, POORLY DIFFERENTIATED NEOPLASM', 'MYELOPROLIFERATIVE'),
  ('INFECTIOUS & PARASITIC DISEASES, SYSTEMIC OR UNSPECIFIED SITES', 'INFECT & PARASITIC'),
  ('MENTAL DISEASES & DISORDERS', 'MENTAL'),
  ('ALCOHOL/DRUG USE & ALCOHOL/DRUG INDUCED ORGANIC MENTAL DISORDERS', 'ALCOHOL/DRUG'),
  ('INJURIES, POISONINGS & TOXIC EFFECTS OF DRUGS', 'POISONINGS'),
  ('BURNS', 'BURNS'),
  ('FACTORS INFLUENCING HLTH STAT & OTHR CONTACTS WITH HLTH SERVCS', 'HLTH SERVCS'),
  ('MULTIPLE SIGNIFICANT TRAUMA', 'MULTIPLE TRAUMA'),
  ('HUMAN IMMUNODEFICIENCY VIRUS INFECTIONS', 'HIV'),
  ('MISSING', 'MISSING')
)
SELECT m.drgver, m.mdc, m.name AS mdc_name, s.short AS mdc_short
FROM mdcn m LEFT JOIN short_names s ON m.name = s.name
