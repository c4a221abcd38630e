-- Events per covariate gate.
WITH survival AS (
  SELECT userid,
         CAST(CASE WHEN retention_1 = 0 THEN 1 WHEN retention_7 = 0 THEN 3 ELSE 7 END AS BIGINT) AS duration,
         CAST(CASE WHEN retention_1 = 1 AND retention_7 = 1 THEN 0 ELSE 1 END AS BIGINT) AS event
  FROM gate_players)
SELECT count(*) FILTER (WHERE event = 1) AS n_events, CAST(3 AS BIGINT) AS n_covariates,
       CAST(30 AS BIGINT) AS required, count(*) FILTER (WHERE event = 1) / 3.0 AS ratio,
       count(*) FILTER (WHERE event = 1) >= 30 AS passed
FROM survival
