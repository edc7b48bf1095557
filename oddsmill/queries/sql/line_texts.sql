-- Each snapshot's non-null lines as report text.
UNPIVOT (
    SELECT id, spread_details AS "Spread", over_under::VARCHAR AS "Total (O/U)",
           moneyline_home::VARCHAR AS "Moneyline Home", moneyline_away::VARCHAR AS "Moneyline Away"
    FROM odds
) ON COLUMNS(* EXCLUDE (id)) INTO NAME line_name VALUE shown
