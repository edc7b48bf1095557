-- with: parse_game_dates, implied_probabilities
WITH ends AS (
    SELECT sport, game_id, provider, first(fair_home ORDER BY updated_at, id) AS opening,
           last(fair_home ORDER BY updated_at, id) AS closing
    FROM implied_probabilities JOIN parse_game_dates USING (sport, game_id)
    WHERE provider IS NOT NULL AND (start_ts IS NULL OR updated_at <= start_ts)
    GROUP BY ALL
), readings AS (
    SELECT sport, game_id, last(home_bet_share ORDER BY fetched_at, id) AS share
    FROM bet_shares JOIN parse_game_dates USING (sport, game_id)
    WHERE home_bet_share BETWEEN 0 AND 1 AND (start_ts IS NULL OR fetched_at <= start_ts)
    GROUP BY ALL
), sided AS (
    SELECT *, coalesce(share, median(opening) OVER (PARTITION BY sport, game_id)) AS support,
           sign(support - 0.5) AS lean
    FROM ends LEFT JOIN readings USING (sport, game_id)
)
SELECT sport, game_id, home_team, away_team, if(lean > 0, 'home', 'away') AS public_side,
       if(share IS NULL, 'opening_favourite', 'bet_shares') AS basis,
       median(if(lean > 0, opening, 1 - opening)) AS opening_chance,
       median(lean * (closing - opening)) AS drift, count(*) AS providers,
       count(*) FILTER (lean * (closing - opening) < 0) AS providers_against
FROM sided JOIN games USING (sport, game_id)
WHERE greatest(support, 1 - support) > 0.52
GROUP BY ALL
HAVING drift <= -0.03 AND 2 * providers_against > providers
