-- with: last_snapshots, line_texts
SELECT sport, game_id, home_team, away_team, line_name,
       max(shown) FILTER (recency = 2) AS old_value, max(shown) FILTER (recency = 1) AS new_value
FROM last_snapshots JOIN line_texts USING (id) JOIN games USING (sport, game_id)
GROUP BY ALL
HAVING old_value <> new_value
