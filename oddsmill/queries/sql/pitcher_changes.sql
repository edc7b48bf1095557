-- with: dated_labels
WITH named AS (
    SELECT DISTINCT id, game_id, game_day, fetched_at, unnest(['home', 'away']) AS side,
           unnest([home_pitcher, away_pitcher]) AS pitcher
    FROM game_updates JOIN dated_labels USING (game_date)
    WHERE sport = 'MLB' AND game_day IS NOT NULL
)
SELECT id, side, game_id, game_day,
       lag(pitcher) OVER (PARTITION BY game_id, game_day, side ORDER BY fetched_at, id)
           AS old_pitcher,
       pitcher AS new_pitcher, fetched_at AS changed_at
FROM named
WHERE pitcher NOT IN ('', 'TBD')
QUALIFY old_pitcher <> new_pitcher
