-- with: dated_odds
SELECT *, moneyline_home::BIGINT - 100 * sign(moneyline_home) AS cents
FROM dated_odds
WHERE provider IS NOT NULL AND abs(moneyline_home::BIGINT) >= 100
