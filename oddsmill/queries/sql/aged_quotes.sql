-- with: current_quotes
SELECT *, epoch(max(updated_at) OVER game) - epoch(updated_at) AS age_seconds
FROM current_quotes
WINDOW game AS (PARTITION BY sport, game_id)
