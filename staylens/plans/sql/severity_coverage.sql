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
k AS (SELECT DISTINCT key_nrd FROM stays),
rk AS (SELECT key_nrd, COUNT(*) AS n FROM severity GROUP BY key_nrd),
bad AS (SELECT COUNT(*) AS n FROM severity_lines) 
SELECT
  (SELECT COUNT(*) FROM k WHERE key_nrd NOT IN (SELECT key_nrd FROM severity WHERE key_nrd IS NOT NULL)) AS stays_without_record,
  (SELECT COUNT(*) FROM severity s WHERE s.key_nrd IS NULL OR s.key_nrd NOT IN (SELECT key_nrd FROM k)) AS records_without_stay,
  (SELECT COUNT(*) FROM rk WHERE key_nrd IS NOT NULL AND n > 1) AS repeated_keys,
  (SELECT n FROM bad) - (SELECT COUNT(*) FROM severity) AS malformed_lines
