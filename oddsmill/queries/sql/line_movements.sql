WITH newest AS (
    SELECT *, lag(odds) OVER history AS earlier
    FROM odds
    WINDOW history AS (PARTITION BY sport, game_id ORDER BY updated_at, id)
    QUALIFY lead(id) OVER history IS NULL
)
SELECT sport, game_id, home_team, away_team,
       earlier.spread_details AS old_spread, spread_details AS new_spread,
       earlier.over_under AS old_total, over_under AS new_total,
       earlier.moneyline_home AS old_home, moneyline_home AS new_home,
       earlier.moneyline_away AS old_away, moneyline_away AS new_away,
       if(old_spread <> new_spread, 1, 0) + if(old_total <> new_total, 1, 0)
           + if(old_home <> new_home, 1, 0) + if(old_away <> new_away, 1, 0) AS lines_moved,
       updated_at
FROM newest JOIN games USING (sport, game_id)
WHERE lines_moved > 0
