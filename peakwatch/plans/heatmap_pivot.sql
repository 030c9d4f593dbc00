-- Peak players by hour label and weekday, hours in descending text order.
WITH activity AS (
  SELECT CASE WHEN regexp_matches(substr(line, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(substr(line, 1, 10), '%Y-%m-%d')::DATE END AS date,
         CASE WHEN regexp_matches(substr(line, 12, 2), '^[0-9][0-9]$')
               AND CAST(substr(line, 12, 2) AS INTEGER) <= 23
              THEN CAST(substr(line, 12, 2) AS INTEGER) END AS h,
         coalesce(TRY_CAST(nullif(regexp_extract(line, ':[\t\n\f\r ]*([0-9]+)$', 1), '') AS BIGINT), 0) AS v
  FROM log_lines
  WHERE length(regexp_replace(line, '[ \t\r\n]', '', 'g')) > 0
), labelled AS (
  SELECT CAST((h + 11) % 12 + 1 AS VARCHAR) || CASE WHEN h < 12 THEN ' AM' ELSE ' PM' END AS hour,
         dayname(date) AS d, v
  FROM activity WHERE date IS NOT NULL AND h IS NOT NULL
), wide AS (
  SELECT hour,
         coalesce(max(CASE WHEN d = 'Friday' THEN v END), 0) AS Friday,
         coalesce(max(CASE WHEN d = 'Monday' THEN v END), 0) AS Monday,
         coalesce(max(CASE WHEN d = 'Saturday' THEN v END), 0) AS Saturday,
         coalesce(max(CASE WHEN d = 'Sunday' THEN v END), 0) AS Sunday,
         coalesce(max(CASE WHEN d = 'Thursday' THEN v END), 0) AS Thursday,
         coalesce(max(CASE WHEN d = 'Tuesday' THEN v END), 0) AS Tuesday,
         coalesce(max(CASE WHEN d = 'Wednesday' THEN v END), 0) AS Wednesday
  FROM labelled GROUP BY hour
)
SELECT *, CAST(row_number() OVER (ORDER BY hour DESC) AS BIGINT) AS display_pos FROM wide
