SELECT (row_number() OVER (
           ORDER BY games_played DESC NULLS LAST, player_name, season NULLS LAST, id))::INTEGER
           AS place,
       player_name, games_played, plate_appearances, home_runs, rbi, stolen_bases, walk_rate,
       strikeout_rate, batting_avg, obp, slg, last_updated
FROM player_stats
QUALIFY place <= 10
ORDER BY place
