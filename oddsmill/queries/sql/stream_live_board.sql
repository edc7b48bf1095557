-- with: latest_odds
SELECT sport, game_id, home_team, away_team, id, provider, spread_details, over_under,
       moneyline_home, moneyline_away, last_updated AS updated_at, snapshots
FROM latest_odds
JOIN games USING (sport, game_id)
JOIN (SELECT sport, game_id, count(*) AS snapshots FROM odds GROUP BY ALL) USING (sport, game_id)
