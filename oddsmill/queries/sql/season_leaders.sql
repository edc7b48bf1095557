-- with: batter_seasons
SELECT season, measure, player_name, figure,
       (rank() OVER (PARTITION BY season, measure ORDER BY figure DESC))::INTEGER AS place
FROM (UNPIVOT batter_seasons ON home_runs, rbi, stolen_bases, batting_avg, obp, slg, woba, xwoba
      INTO NAME measure VALUE figure)
WHERE measure IN ('home_runs', 'rbi', 'stolen_bases') OR plate_appearances >= 502
QUALIFY place <= 10
