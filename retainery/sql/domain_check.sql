-- Offending non-null values of the closed-domain columns.
SELECT column_name, bad_value, count(*) AS n_rows FROM (
  SELECT 'retention_1' AS column_name, CAST(retention_1 AS VARCHAR) AS bad_value FROM player_uploads
    WHERE retention_1 NOT IN (0, 1)
  UNION ALL SELECT 'retention_7', CAST(retention_7 AS VARCHAR) FROM player_uploads WHERE retention_7 NOT IN (0, 1)
  UNION ALL SELECT 'version', version FROM player_uploads WHERE version NOT IN ('gate_30', 'gate_40'))
GROUP BY column_name, bad_value
