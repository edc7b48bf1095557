SELECT *, (updated_at AT TIME ZONE 'UTC')::DATE AS quote_day,
       date_trunc('week', quote_day)::DATE AS week_start
FROM odds
