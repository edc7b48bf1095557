-- with: format_board_columns, add_matchups, latest_odds
SELECT game_id, game_date, matchup, shown.* EXCLUDE (sport, game_id, game_date, spread)
FROM format_board_columns AS shown
JOIN add_matchups USING (sport, game_id)
JOIN latest_odds USING (sport, game_id)
WHERE sport = 'MLB'
ORDER BY latest_odds.last_updated DESC, game_id
