-- with: line_texts
WITH steps AS (
    SELECT *, lag(id) OVER history AS previous_id, lag(updated_at) OVER history AS previous_at
    FROM odds
    WHERE provider IS NOT NULL
    WINDOW history AS (PARTITION BY sport, game_id, provider ORDER BY updated_at, id)
)
SELECT steps.id, later.line_name, sport, game_id, provider, earlier.shown AS old_value,
       later.shown AS new_value, previous_at, updated_at
FROM steps
JOIN line_texts AS later ON later.id = steps.id
JOIN line_texts AS earlier ON earlier.id = previous_id AND earlier.line_name = later.line_name
WHERE earlier.shown <> later.shown
