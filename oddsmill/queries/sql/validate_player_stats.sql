WITH checked AS (
    SELECT id, player_name, season,
           season IS NULL AS no_season,
           least(at_bats, plate_appearances, hits, singles, doubles, home_runs, strikeouts, walks,
                 rbi, stolen_bases, games_played) < 0 AS negative_count,
           hits > at_bats OR at_bats > plate_appearances AS count_order,
           singles::BIGINT + doubles + home_runs > hits AS hit_types,
           at_bats > 0 AND abs(batting_avg - hits / at_bats) > 0.001 AS average_mismatch,
           plate_appearances > 0 AND (abs(strikeout_rate - strikeouts / plate_appearances) > 0.001
                                      OR abs(walk_rate - walks / plate_appearances) > 0.001)
               AS rate_mismatch
    FROM player_stats
)
SELECT id, rule_name, player_name, season
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (id, player_name, season))
      INTO NAME rule_name VALUE broken)
WHERE broken
