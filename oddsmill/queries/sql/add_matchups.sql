-- with: named_games
SELECT sport, game_id,
       CASE WHEN sport = 'NFL' THEN away_nickname || ' @ ' || home_nickname
            ELSE format('{} ({}) @ {} ({}) - {}',
                        coalesce(away_team, 'TBD'), coalesce(nullif(away_pitcher, ''), 'TBD'),
                        coalesce(home_team, 'TBD'), coalesce(nullif(home_pitcher, ''), 'TBD'),
                        coalesce(start_time, 'TBD')) END AS matchup
FROM named_games
