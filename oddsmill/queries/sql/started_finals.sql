-- with: parse_game_dates, final_scores
SELECT final_scores.*, start_ts
FROM final_scores JOIN parse_game_dates USING (sport, game_id)
WHERE final_scores.game_day = (start_ts AT TIME ZONE 'America/Denver')::DATE
