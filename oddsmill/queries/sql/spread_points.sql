WITH cells AS (
    SELECT id, lower(replace(trim(split_part(spread_details, '|', 1), ' '), '−', '-')) AS cell
    FROM odds
    WHERE spread_details IS NOT NULL
)
SELECT id,
       CASE WHEN regexp_full_match(cell, '[+-]\d+(\.\d+)?') THEN 'away_line'
            WHEN cell IN ('pk', 'even') THEN 'level'
            WHEN regexp_full_match(cell, '\S+ -\d+(\.\d+)?') THEN 'favourite'
            ELSE 'unknown' END AS notation,
       CASE notation WHEN 'level' THEN 0
                     WHEN 'away_line' THEN abs(cell::DOUBLE)
                     WHEN 'favourite' THEN split_part(cell, ' -', 2)::DOUBLE END AS points,
       CASE notation WHEN 'level' THEN 0 WHEN 'away_line' THEN cell::DOUBLE END AS away_handicap
FROM cells
