-- The parsed activity table: one row per non-blank line whose date and hour read.
WITH scanned AS (
  SELECT line_id, log_name, line FROM log_lines
  WHERE length(regexp_replace(line, '[ \t\r\n]', '', 'g')) > 0
), parsed AS (
  SELECT line_id, log_name, line,
         CASE WHEN regexp_matches(substr(line, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(substr(line, 1, 10), '%Y-%m-%d')::DATE END AS date,
         CASE WHEN regexp_matches(substr(line, 12, 2), '^[0-9][0-9]$')
               AND CAST(substr(line, 12, 2) AS INTEGER) <= 23
              THEN CAST(substr(line, 12, 2) AS INTEGER) END AS h,
         coalesce(TRY_CAST(nullif(regexp_extract(line, ':[\t\n\f\r ]*([0-9]+)$', 1), '') AS BIGINT), 0) AS online_players
  FROM scanned
)
SELECT line_id, log_name, date, dayname(date) AS day_of_week,
       CAST((h + 11) % 12 + 1 AS VARCHAR) || CASE WHEN h < 12 THEN ' AM' ELSE ' PM' END AS hour,
       monthname(date) AS month, online_players,
       CASE WHEN online_players > 0
            THEN coalesce(nullif(regexp_extract(line, '- INFO - ([^:]+) :', 1), ''), '0') END AS server_name
FROM parsed
WHERE date IS NOT NULL AND h IS NOT NULL
