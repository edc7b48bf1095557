-- The captures of the JSON feeds whose body is one object in standard JSON.
-- DuckDB by itself would also accept NaN, Infinity and a trailing comma.
SELECT DISTINCT payload_id, feed, fetched_at, try_cast(body AS JSON) AS document
FROM payloads
WHERE feed IN ('mlb_schedule', 'nfl_scoreboard') AND json_type(document) = 'OBJECT'
  AND NOT regexp_matches(
      regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
