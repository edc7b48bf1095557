-- with: parse_game_dates
SELECT sport, game_id, start_ts, (start_ts AT TIME ZONE 'America/Denver')::DATE AS local_day,
       coalesce(strftime(start_ts AT TIME ZONE 'America/Denver', '%-I:%M%p'), 'TBD') AS local_clock
FROM parse_game_dates
