SELECT * EXCLUDE (id, fetched_at),
       CASE sign(home_score - away_score) WHEN 1 THEN 'home' WHEN -1 THEN 'away' ELSE 'tie' END
           AS winner
FROM (SELECT DISTINCT ON (sport, game_id, game_day) *
      FROM results
      ORDER BY fetched_at DESC, id DESC)
WHERE game_day IS NOT NULL AND home_score >= 0 AND away_score >= 0
