-- with: batter_seasons
SELECT player_name, count(*)::INTEGER AS seasons, min(season) AS first_season,
       max(season) AS last_season, sum(games_played)::BIGINT AS games_played,
       sum(plate_appearances)::BIGINT AS plate_appearances, sum(hits)::BIGINT AS hits,
       sum(home_runs)::BIGINT AS home_runs,
       sum(hits) FILTER (at_bats > 0) / sum(at_bats) FILTER (at_bats > 0 AND hits IS NOT NULL)
           AS batting_avg,
       weighted_avg(woba, if(plate_appearances > 0, plate_appearances, NULL)) AS woba
FROM batter_seasons
GROUP BY player_name
