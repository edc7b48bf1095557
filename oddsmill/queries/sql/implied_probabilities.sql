WITH prices AS (
    SELECT *, moneyline_home::DOUBLE AS home, moneyline_away::DOUBLE AS away FROM odds
)
SELECT id, sport, game_id, provider, updated_at,
       if(home > 0, 100 / (home + 100), -home / (100 - home)) AS implied_home,
       if(away > 0, 100 / (away + 100), -away / (100 - away)) AS implied_away,
       implied_home + implied_away AS overround, implied_home / overround AS fair_home
FROM prices
WHERE abs(home) >= 100 AND abs(away) >= 100
