SELECT *
FROM odds
WHERE provider IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sport, game_id, provider ORDER BY updated_at DESC, id DESC) = 1
