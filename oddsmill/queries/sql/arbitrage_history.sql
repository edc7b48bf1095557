WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY updated_at, id) AS turn
    FROM odds
    WHERE provider IS NOT NULL
), asked AS (
    SELECT id, sport, game_id, updated_at, turn, quoting.provider
    FROM numbered
    JOIN (SELECT DISTINCT sport, game_id, provider FROM numbered) AS quoting USING (sport, game_id)
), best AS (
    SELECT asked.id, sport, game_id, asked.updated_at,
           max(moneyline_home) FILTER (abs(moneyline_home::BIGINT) >= 100)::DOUBLE AS home,
           max(moneyline_away) FILTER (abs(moneyline_away::BIGINT) >= 100)::DOUBLE AS away
    FROM asked ASOF JOIN numbered AS standing USING (sport, game_id, provider, turn)
    WHERE epoch(asked.updated_at) - epoch(standing.updated_at) <= 600
    GROUP BY ALL
)
SELECT id, sport, game_id, updated_at, home::INTEGER AS best_home, away::INTEGER AS best_away,
       1 / (if(home > 0, 100, -home) / (abs(home) + 100)
            + if(away > 0, 100, -away) / (abs(away) + 100)) AS payout
FROM best
WHERE home - 100 * sign(home) + away - 100 * sign(away) > 0
