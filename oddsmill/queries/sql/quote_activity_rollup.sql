-- with: dated_odds
SELECT CASE grouping(sport, provider, quote_day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'provider' WHEN 3 THEN 'sport' ELSE 'all' END AS grain,
       sport, provider, quote_day, count(*) AS snapshots,
       count(DISTINCT (sport, game_id)) AS games, count(spread_details) AS with_spread,
       count(over_under) AS with_total,
       count(moneyline_home) FILTER (moneyline_away IS NOT NULL) AS with_moneylines
FROM dated_odds
GROUP BY ROLLUP (sport, provider, quote_day)
HAVING snapshots > 0
