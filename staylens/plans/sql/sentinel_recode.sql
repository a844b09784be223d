SELECT key_nrd,
  CASE WHEN age <= -99 THEN NULL WHEN age <= -5 THEN -1 ELSE age END AS age,
  CASE WHEN aweekend <= -99 THEN NULL WHEN aweekend <= -5 THEN -1 ELSE aweekend END AS aweekend,
  CASE WHEN died <= -99 THEN NULL WHEN died <= -5 THEN -1 ELSE died END AS died,
  CASE WHEN dispuniform <= -99 THEN NULL WHEN dispuniform <= -5 THEN -1 ELSE dispuniform END AS dispuniform,
  CASE WHEN elective <= -99 THEN NULL WHEN elective <= -5 THEN -1 ELSE elective END AS elective,
  CASE WHEN female <= -99 THEN NULL WHEN female <= -5 THEN -1 ELSE female END AS female,
  CASE WHEN hcup_ed <= -99 THEN NULL WHEN hcup_ed <= -5 THEN -1 ELSE hcup_ed END AS hcup_ed,
  CASE WHEN los <= -99 THEN NULL WHEN los <= -5 THEN -1 ELSE los END AS los,
  CASE WHEN pay1 <= -99 THEN NULL WHEN pay1 <= -5 THEN -1 ELSE pay1 END AS pay1,
  CASE WHEN pl_nchs <= -99 THEN NULL WHEN pl_nchs <= -5 THEN -1 ELSE pl_nchs END AS pl_nchs,
  CASE WHEN prday1 <= -99 THEN NULL WHEN prday1 <= -5 THEN -1 ELSE prday1 END AS prday1,
  CASE WHEN prday2 <= -99 THEN NULL WHEN prday2 <= -5 THEN -1 ELSE prday2 END AS prday2,
  CASE WHEN prday3 <= -99 THEN NULL WHEN prday3 <= -5 THEN -1 ELSE prday3 END AS prday3,
  CASE WHEN prday4 <= -99 THEN NULL WHEN prday4 <= -5 THEN -1 ELSE prday4 END AS prday4,
  CASE WHEN prday5 <= -99 THEN NULL WHEN prday5 <= -5 THEN -1 ELSE prday5 END AS prday5,
  CASE WHEN prday6 <= -99 THEN NULL WHEN prday6 <= -5 THEN -1 ELSE prday6 END AS prday6,
  CASE WHEN prday7 <= -99 THEN NULL WHEN prday7 <= -5 THEN -1 ELSE prday7 END AS prday7,
  CASE WHEN prday8 <= -99 THEN NULL WHEN prday8 <= -5 THEN -1 ELSE prday8 END AS prday8,
  CASE WHEN prday9 <= -99 THEN NULL WHEN prday9 <= -5 THEN -1 ELSE prday9 END AS prday9,
  CASE WHEN prday10 <= -99 THEN NULL WHEN prday10 <= -5 THEN -1 ELSE prday10 END AS prday10,
  CASE WHEN prday11 <= -99 THEN NULL WHEN prday11 <= -5 THEN -1 ELSE prday11 END AS prday11,
  CASE WHEN prday12 <= -99 THEN NULL WHEN prday12 <= -5 THEN -1 ELSE prday12 END AS prday12,
  CASE WHEN prday13 <= -99 THEN NULL WHEN prday13 <= -5 THEN -1 ELSE prday13 END AS prday13,
  CASE WHEN prday14 <= -99 THEN NULL WHEN prday14 <= -5 THEN -1 ELSE prday14 END AS prday14,
  CASE WHEN prday15 <= -99 THEN NULL WHEN prday15 <= -5 THEN -1 ELSE prday15 END AS prday15,
  CASE WHEN resident <= -99 THEN NULL WHEN resident <= -5 THEN -1 ELSE resident END AS resident,
  CASE WHEN totchg <= -99 THEN NULL WHEN totchg <= -5 THEN -1 ELSE totchg END AS totchg,
  CASE WHEN zipinc_qrtl <= -99 THEN NULL WHEN zipinc_qrtl <= -5 THEN -1 ELSE zipinc_qrtl END AS zipinc_qrtl
FROM (SELECT DISTINCT * FROM stays)
