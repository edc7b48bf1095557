-- with: named_games, latest_odds, dated_labels
SELECT *
FROM named_games
JOIN latest_odds USING (sport, game_id)
LEFT JOIN dated_labels USING (game_date)
