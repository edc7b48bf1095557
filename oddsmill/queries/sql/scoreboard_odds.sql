-- with: scoreboard_records
SELECT payload_id, pos, fetched_at, game_id, provider, spread_details, over_under, moneyline_home,
       moneyline_away, updated_at
FROM scoreboard_records
WHERE is_valid AND is_quoted
