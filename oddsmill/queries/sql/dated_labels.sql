-- Every date label of the game tables with its day in 2025, and its month and day alone.
WITH words AS (
    SELECT DISTINCT game_date, regexp_extract_all(game_date, '[^\s\v\x85\pZ]+') AS word
    FROM (SELECT game_date FROM games UNION SELECT game_date FROM game_updates)
), parts AS (
    SELECT game_date,
           CASE WHEN len(word) >= 3 THEN list_position(
               ['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
               word[2]) END AS label_month,
           try_cast(regexp_replace(word[3], '[^0-9]', '', 'g') AS INTEGER) AS label_day,
           CASE WHEN regexp_full_match(game_date, '\d{4}-\d\d-\d\d')
               THEN try_cast(game_date AS DATE) END AS iso_day
    FROM words
)
SELECT *, coalesce(try(make_date(2025, label_month, label_day)), iso_day) AS game_day
FROM parts
