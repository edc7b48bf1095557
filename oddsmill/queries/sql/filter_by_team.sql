-- with: board_rows
SELECT sport, game_id, home_team, away_team, home_nickname, away_nickname, last_updated
FROM board_rows
WHERE regexp_matches(home_team, 'RÍO|[nr]s$', 'i') OR regexp_matches(away_team, 'RÍO|[nr]s$', 'i')
