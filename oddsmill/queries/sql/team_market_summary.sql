-- with: last_priced_games
WITH sides AS (
    SELECT sport, home_nickname AS nickname, true AS at_home, implied_home AS own,
           implied_away AS other, over_under
    FROM last_priced_games
    UNION ALL
    SELECT sport, away_nickname, false, implied_away, implied_home, over_under
    FROM last_priced_games
)
SELECT sport, nickname, count(*) AS appearances, count(*) FILTER (at_home) AS home_games,
       count(*) FILTER (own > other) AS favoured, sum(own / (own + other)) AS expected_wins,
       avg(over_under) AS mean_total
FROM sides
WHERE nickname <> ''
GROUP BY ALL
