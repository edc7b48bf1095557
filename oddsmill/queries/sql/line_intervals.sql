WITH marked AS (
    SELECT *, (spread_details, over_under, moneyline_home, moneyline_away) AS lines,
           lag(lines) OVER history IS DISTINCT FROM lines AS starts_run
    FROM odds
    WINDOW history AS (PARTITION BY sport, game_id, provider ORDER BY updated_at, id)
), numbered AS (
    SELECT *, sum(if(starts_run, 1, 0)) OVER history AS run
    FROM marked
    WINDOW history AS (PARTITION BY sport, game_id, provider ORDER BY updated_at, id)
)
SELECT max(id) FILTER (starts_run) AS first_id, sport, game_id, provider, spread_details,
       over_under, moneyline_home, moneyline_away, min(updated_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY sport, game_id, provider ORDER BY run) AS valid_to,
       count(*) AS snapshots
FROM numbered
GROUP BY sport, game_id, provider, run, spread_details, over_under, moneyline_home, moneyline_away
