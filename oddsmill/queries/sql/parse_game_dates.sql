-- with: dated_labels
WITH clocks AS (
    SELECT *, upper(regexp_replace(start_time, '[\s\pZ]', '', 'g')) AS clock,
           game_day + try_strptime(clock, '%I:%M%p')::TIME AS local_start,
           local_start AT TIME ZONE 'America/Denver' AS later_reading,
           later_reading - INTERVAL 1 HOUR AS earlier_reading
    FROM games LEFT JOIN dated_labels USING (game_date)
)
SELECT sport, game_id, game_day,
       CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\dT[\d:.]{5,}(Z|[+-][\d:]+)')
                THEN try_cast(
                    regexp_replace(start_time, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ)
            WHEN earlier_reading AT TIME ZONE 'America/Denver' = local_start THEN earlier_reading
            ELSE later_reading END AS start_ts
FROM clocks
