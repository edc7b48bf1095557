-- with: started_finals, spread_points, implied_probabilities
WITH closing AS (
    SELECT DISTINCT ON (sport, game_id, provider) *,
           split_part(trim(spread_details), ' ', 1) AS word,
           CASE winner WHEN 'home' THEN moneyline_home WHEN 'away' THEN moneyline_away END AS price
    FROM odds JOIN started_finals USING (sport, game_id)
    WHERE provider IS NOT NULL AND updated_at <= start_ts
    ORDER BY updated_at DESC, id DESC
), spreads AS (
    SELECT closing.*, fair_home,
           CASE WHEN notation <> 'favourite' THEN away_handicap
                WHEN home_abbr = away_abbr THEN NULL
                WHEN word = home_abbr THEN points
                WHEN word = away_abbr THEN -points END AS handicap
    FROM closing LEFT JOIN spread_points USING (id) LEFT JOIN implied_probabilities USING (id)
)
SELECT sport, game_id, provider, game_day, home_score, away_score, handicap AS away_handicap,
       ['home', 'push', 'away'][2 + sign(away_score + handicap - home_score)] AS spread_result,
       over_under AS close_total,
       ['under', 'push', 'over'][2 + sign(home_score::BIGINT + away_score - over_under)]
           AS total_result,
       winner,
       CASE WHEN price >= 100 THEN price / 100 WHEN price <= -100 THEN -100 / price END
           AS winner_profit,
       fair_home
FROM spreads
