-- with: current_quotes
WITH best AS (
    SELECT sport, game_id,
           last(quote ORDER BY moneyline_home, updated_at, id)
               FILTER (abs(moneyline_home::BIGINT) >= 100) AS home,
           last(quote ORDER BY moneyline_away, updated_at, id)
               FILTER (abs(moneyline_away::BIGINT) >= 100) AS away
    FROM current_quotes AS quote
    GROUP BY sport, game_id
)
SELECT sport, game_id, home_team, away_team,
       home.moneyline_home AS best_home, home.provider AS home_provider,
       home.updated_at AS home_quoted_at,
       away.moneyline_away AS best_away, away.provider AS away_provider,
       away.updated_at AS away_quoted_at
FROM best JOIN games USING (sport, game_id)
