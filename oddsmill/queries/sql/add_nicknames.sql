-- with: named_games
SELECT sport, game_id, home_team, away_team, home_nickname, away_nickname
FROM named_games
