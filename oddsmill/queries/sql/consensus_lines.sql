-- with: current_quotes, implied_probabilities
SELECT sport, game_id, count(*)::INTEGER AS providers, median(over_under) AS median_total,
       min(over_under) AS min_total, max(over_under) AS max_total,
       median(fair_home) AS median_fair_home
FROM current_quotes LEFT JOIN implied_probabilities USING (sport, game_id, id)
GROUP BY sport, game_id
