-- with: parse_game_dates
SELECT sport, game_id, provider, start_ts, min(updated_at) AS opened_at,
       max(updated_at) AS closed_at,
       first(over_under ORDER BY updated_at, id) AS open_total,
       last(over_under ORDER BY updated_at, id) AS close_total,
       first(moneyline_home ORDER BY updated_at, id) AS open_home,
       last(moneyline_home ORDER BY updated_at, id) AS close_home,
       first(moneyline_away ORDER BY updated_at, id) AS open_away,
       last(moneyline_away ORDER BY updated_at, id) AS close_away,
       count(*) AS snapshots
FROM odds JOIN parse_game_dates USING (sport, game_id)
WHERE provider IS NOT NULL AND updated_at <= start_ts
GROUP BY ALL
