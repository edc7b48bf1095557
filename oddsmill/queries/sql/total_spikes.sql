SELECT id, sport, game_id, provider, updated_at, over_under,
       median(over_under) OVER nearby AS typical_total
FROM odds
WHERE over_under IS NOT NULL
WINDOW nearby AS (PARTITION BY sport, game_id ORDER BY updated_at, id
                  ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(*) OVER nearby >= 4
    AND (over_under > 2 * typical_total OR over_under < typical_total / 2)
