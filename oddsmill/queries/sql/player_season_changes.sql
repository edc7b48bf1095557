-- with: batter_seasons
SELECT player_name, later.season, later.home_runs::BIGINT - earlier.home_runs AS home_runs_change,
       later.woba - earlier.woba AS woba_change, later.xwoba - earlier.xwoba AS xwoba_change,
       later.barrel_pct - earlier.barrel_pct AS barrel_pct_change,
       earlier.woba - earlier.xwoba AS previous_luck
FROM batter_seasons AS later JOIN batter_seasons AS earlier USING (player_name)
WHERE later.season = earlier.season::BIGINT + 1
