SELECT *, (updated_at AT TIME ZONE 'UTC')::DATE AS snapshot_day
FROM odds
WHERE sport = 'NFL'
