-- with: batter_seasons
WITH measures AS (
    SELECT column_name AS measure FROM (DESCRIBE player_stats) WHERE column_type = 'DOUBLE'
), figures AS (
    UNPIVOT (SELECT *, woba AS production FROM batter_seasons WHERE plate_appearances >= 300)
    ON COLUMNS(* EXCLUDE (player_name, season, last_updated, production))
    INTO NAME measure VALUE figure
), pairs AS (
    SELECT measure, earlier.figure AS first_year, later.figure AS second_year, later.production
    FROM figures AS earlier JOIN figures AS later USING (player_name, measure)
    WHERE later.season = earlier.season::BIGINT + 1 AND later.production IS NOT NULL
)
SELECT measure, count(production) AS pairs,
       nullif(corr(first_year, second_year), 'NaN') AS repeat_correlation,
       nullif(corr(first_year, production), 'NaN') AS woba_correlation
FROM measures LEFT JOIN pairs USING (measure)
GROUP BY measure
