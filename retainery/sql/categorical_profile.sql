-- Value counts, cardinality and mode of the arm label in the upload log.
WITH c AS (SELECT version AS value, count(*) AS n_rows FROM player_uploads WHERE version IS NOT NULL GROUP BY version),
m AS (SELECT value FROM c ORDER BY n_rows DESC, value COLLATE "binary" LIMIT 1)
SELECT 'version' AS column_name, value, n_rows, (SELECT count(*) FROM c) AS cardinality,
       value = (SELECT value FROM m) AS is_mode
FROM c
