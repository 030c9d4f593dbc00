-- Non-blank lines whose date or hour cannot be read, with the first failing reason.
WITH scanned AS (
  SELECT line_id, log_name, line,
         CASE WHEN regexp_matches(substr(line, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(substr(line, 1, 10), '%Y-%m-%d')::DATE END AS date,
         regexp_matches(substr(line, 12, 2), '^[0-9][0-9]$')
           AND TRY_CAST(substr(line, 12, 2) AS INTEGER) <= 23 AS hour_ok
  FROM log_lines
  WHERE length(regexp_replace(line, '[ \t\r\n]', '', 'g')) > 0
)
SELECT line_id, log_name, line AS raw,
       CASE WHEN date IS NULL THEN 'bad_date' ELSE 'bad_hour' END AS reason
FROM scanned
WHERE date IS NULL OR NOT hour_ok
