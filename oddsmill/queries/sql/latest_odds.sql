-- with: last_snapshots
SELECT * EXCLUDE (recency) RENAME (updated_at AS last_updated)
FROM last_snapshots
WHERE recency = 1
