-- with: line_change_history, current_quotes
SELECT sport, game_id, provider, home_team, away_team, line_name, old_value, new_value
FROM line_change_history SEMI JOIN current_quotes USING (id) JOIN games USING (sport, game_id)
