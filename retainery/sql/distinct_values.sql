-- Distinct arm labels in code-point order.
SELECT CAST(row_number() OVER (ORDER BY value COLLATE "binary") AS BIGINT) AS position, value
FROM (SELECT DISTINCT version AS value FROM player_uploads WHERE version IS NOT NULL)
