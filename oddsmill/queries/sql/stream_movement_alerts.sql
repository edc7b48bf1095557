-- with: line_texts
WITH on_time AS (
    SELECT *
    FROM odds
    WHERE provider IS NOT NULL
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY sport, game_id, provider ORDER BY id)
), steps AS (
    SELECT *, lag(id) OVER (PARTITION BY sport, game_id, provider ORDER BY id) AS previous_id
    FROM on_time
)
SELECT steps.id, later.line_name, sport, game_id, provider, earlier.shown AS old_value,
       later.shown AS new_value, updated_at
FROM steps
JOIN line_texts AS later ON later.id = steps.id
JOIN line_texts AS earlier ON earlier.id = previous_id AND earlier.line_name = later.line_name
WHERE earlier.shown <> later.shown
