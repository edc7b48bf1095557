-- with: schedule_records, scoreboard_records
-- Each check is a field, its text, whether failing rejects the record, and whether it fails.
WITH checked AS (
    SELECT payload_id, feed, fetched_at, pos, unnest([
               ('gamePk', NULL, true, NOT has_number),
               ('gameDate', start_text, NOT has_start, start_ts IS NULL),
               ('officialDate', day_text, true, official_date IS NULL),
               ('away.team.name', away_team, true, NOT has_away),
               ('home.team.name', home_team, true, NOT has_home)]) AS outcome
    FROM schedule_records
    UNION ALL
    SELECT payload_id, feed, fetched_at, pos, unnest([
               ('id', NULL, true, NOT has_id),
               ('date', start_text, true, start_ts IS NULL),
               ('away.team.name', away_team, true, away_nickname IS NULL),
               ('home.team.name', home_team, true, home_nickname IS NULL),
               ('overUnder', total_text, false, lines[1] <> '' AND over_under IS NULL),
               ('moneylineHome', home_price_text, false, lines[2] <> '' AND moneyline_home IS NULL),
               ('moneylineAway', away_price_text, false, lines[3] <> '' AND moneyline_away IS NULL)
           ])
    FROM scoreboard_records
)
SELECT payload_id, feed, fetched_at, pos, outcome[1] AS field, outcome[2] AS text,
       outcome[3] AS rejects
FROM checked
WHERE outcome[4]
