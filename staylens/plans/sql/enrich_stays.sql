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
s AS (SELECT DISTINCT * FROM stays)
SELECT s.key_nrd, s.hosp_nrd, h.hosp_bedsize, h.h_contrl, h.hosp_urcat4, h.hosp_ur_teach, h.n_disc_u,
       h.n_hosp_u, h.s_disc_u, h.s_hosp_u, h.total_disc, v.aprdrg_risk_mortality, v.aprdrg_severity
FROM s LEFT JOIN hospitals h ON s.hosp_nrd = h.hosp_nrd LEFT JOIN severity v ON s.key_nrd = v.key_nrd
