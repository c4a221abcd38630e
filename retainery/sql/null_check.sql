-- Null cells per column of the upload log.
SELECT column_name, n_null, n_null = 0 AS passed FROM (
SELECT 'userid' AS column_name, count(*) FILTER (WHERE userid IS NULL) AS n_null FROM player_uploads
UNION ALL SELECT 'version', count(*) FILTER (WHERE version IS NULL) FROM player_uploads
UNION ALL SELECT 'sum_gamerounds', count(*) FILTER (WHERE sum_gamerounds IS NULL) FROM player_uploads
UNION ALL SELECT 'retention_1', count(*) FILTER (WHERE retention_1 IS NULL) FROM player_uploads
UNION ALL SELECT 'retention_7', count(*) FILTER (WHERE retention_7 IS NULL) FROM player_uploads
UNION ALL SELECT 'uploaded_at', count(*) FILTER (WHERE uploaded_at IS NULL) FROM player_uploads
)
