-- with: batter_seasons
SELECT player_name, season, measure, figure,
       100 * percent_rank() OVER (
           PARTITION BY season, measure
           ORDER BY if(measure IN ('strikeout_rate', 'whiff_pct'), -figure, figure)) AS percentile
FROM (UNPIVOT batter_seasons
      ON xwoba, barrel_pct, hard_hit_pct, ev50, walk_rate, strikeout_rate, whiff_pct
      INTO NAME measure VALUE figure)
