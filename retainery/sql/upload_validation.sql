-- All eight checks of the raw player contract over the upload log.
WITH s AS (
  SELECT count(*) FILTER (WHERE userid IS NULL) AS null_userid,
         CAST(sum(CAST(userid IS NULL AS INT) + CAST(version IS NULL AS INT) + CAST(sum_gamerounds IS NULL AS INT)
             + CAST(retention_1 IS NULL AS INT) + CAST(retention_7 IS NULL AS INT)) AS BIGINT) AS null_cells,
         count(*) FILTER (WHERE sum_gamerounds < 0) AS negative_rounds,
         count(*) FILTER (WHERE retention_1 NOT IN (0, 1)) AS bad_retention_1,
         count(*) FILTER (WHERE retention_7 NOT IN (0, 1)) AS bad_retention_7,
         count(*) FILTER (WHERE version NOT IN ('gate_30', 'gate_40')) AS unknown_version
  FROM player_uploads),
dup AS (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_bad
        FROM (SELECT count(*) AS n FROM player_uploads WHERE userid IS NOT NULL GROUP BY userid)),
checks AS (
  SELECT 'missing_columns' AS "check", CAST(0 AS BIGINT) AS n_bad
  UNION ALL SELECT 'null_userid', null_userid FROM s
  UNION ALL SELECT 'null_cells', null_cells FROM s
  UNION ALL SELECT 'negative_rounds', negative_rounds FROM s
  UNION ALL SELECT 'bad_retention_1', bad_retention_1 FROM s
  UNION ALL SELECT 'bad_retention_7', bad_retention_7 FROM s
  UNION ALL SELECT 'unknown_version', unknown_version FROM s
  UNION ALL SELECT 'duplicate_userid', n_bad FROM dup)
SELECT "check", n_bad, n_bad = 0 AS passed FROM checks
