-- with: board_rows
SELECT sport, game_id, coalesce(strftime(game_day, '%b %d'), 'TBD') AS game_date,
       coalesce(spread_details, 'N/A') AS spread, coalesce(over_under::VARCHAR, 'N/A') AS total,
       coalesce(if(sport = 'NFL' AND moneyline_home > 0, '+', '') || moneyline_home, 'N/A')
           AS moneyline_home,
       coalesce(if(sport = 'NFL' AND moneyline_away > 0, '+', '') || moneyline_away, 'N/A')
           AS moneyline_away,
       strftime(last_updated AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS last_updated
FROM board_rows
