WITH checked AS (
    SELECT id, sport, game_id,
           games.game_id IS NULL AS unknown_game,
           provider IS NULL AS no_provider,
           spread_details IS NULL AND coalesce(over_under, moneyline_home, moneyline_away) IS NULL
               AS no_lines,
           moneyline_home BETWEEN -99 AND 99 OR moneyline_away BETWEEN -99 AND 99 AS bad_price,
           id > min(id) OVER (PARTITION BY sport, game_id, provider, spread_details, over_under,
                                           moneyline_home, moneyline_away, updated_at) AS duplicate
    FROM odds LEFT JOIN games USING (sport, game_id)
)
SELECT id, rule_name, sport, game_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (id, sport, game_id)) INTO NAME rule_name VALUE broken)
WHERE broken
