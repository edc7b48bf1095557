-- with: spread_points
WITH spreads AS (
    SELECT *, coalesce(away_handicap, -points) AS line,
           CASE notation
               WHEN 'away_line' THEN 'away'
               WHEN 'favourite' THEN upper(split_part(trim(spread_details), ' ', 1))
           END AS named
    FROM odds JOIN spread_points USING (id)
    WHERE sport = 'NFL' AND provider IS NOT NULL AND notation <> 'unknown'
), pairs AS (
    SELECT *, lag(spreads) OVER (PARTITION BY game_id, provider ORDER BY updated_at, id) AS was
    FROM spreads
), steps AS (
    SELECT id, sport, game_id, provider, updated_at, coalesce(named, was.named) AS side,
           CASE WHEN coalesce(named = was.named, true) THEN was.line
                WHEN notation = was.notation OR line > 0 THEN was.points
                ELSE -was.points END AS old_handicap,
           line AS new_handicap, unnest([-7, -3, 3, 7]) AS key_number
    FROM pairs
)
SELECT *, CASE key_number WHEN new_handicap THEN 'onto' WHEN old_handicap THEN 'off'
                          ELSE 'through' END AS move
FROM steps
WHERE old_handicap <> new_handicap
  AND key_number BETWEEN least(old_handicap, new_handicap) AND greatest(old_handicap, new_handicap)
