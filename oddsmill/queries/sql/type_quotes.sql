WITH trimmed AS (
    SELECT DISTINCT id,
           replace(regexp_replace(COLUMNS('over_under|moneyline'),
                                  '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '−', '-')
    FROM raw_quotes
), typed AS (
    SELECT id,
           CASE WHEN regexp_full_match(over_under, '[+-]?(\d+\.?\d*|\.\d+)')
               THEN try_cast(over_under AS DOUBLE) END AS over_under,
           CASE WHEN regexp_full_match(moneyline_home, '[+-]?\d+')
               THEN try_cast(moneyline_home AS INTEGER) END AS moneyline_home,
           CASE WHEN regexp_full_match(moneyline_away, '[+-]?\d+')
               THEN try_cast(moneyline_away AS INTEGER) END AS moneyline_away
    FROM trimmed
)
SELECT typed.*,
       if(typed.over_under IS NULL AND trimmed.over_under <> '', ['over_under'], [])
       || if(typed.moneyline_home IS NULL AND trimmed.moneyline_home <> '', ['moneyline_home'], [])
       || if(typed.moneyline_away IS NULL AND trimmed.moneyline_away <> '', ['moneyline_away'], [])
           AS unparsed
FROM typed JOIN trimmed USING (id)
