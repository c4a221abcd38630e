-- Kaplan-Meier curve over all players.
WITH survival AS (
  SELECT userid,
         CAST(CASE WHEN retention_1 = 0 THEN 1 WHEN retention_7 = 0 THEN 3 ELSE 7 END AS BIGINT) AS duration,
         CAST(CASE WHEN retention_1 = 1 AND retention_7 = 1 THEN 0 ELSE 1 END AS BIGINT) AS event
  FROM gate_players),
life AS (SELECT duration AS time_days, count(*) AS n_rows, count(*) FILTER (WHERE event = 1) AS n_events,
                count(*) FILTER (WHERE event = 0) AS n_censored FROM survival GROUP BY duration),
risk AS (SELECT *, CAST(sum(n_rows) OVER (ORDER BY time_days DESC) AS BIGINT) AS n_at_risk FROM life)
SELECT time_days, n_at_risk, n_events, n_censored,
       product(1.0 - CAST(n_events AS DOUBLE) / n_at_risk) OVER (ORDER BY time_days) AS survival_prob
FROM risk
UNION ALL
SELECT CAST(0 AS BIGINT), (SELECT count(*) FROM survival), CAST(0 AS BIGINT), CAST(0 AS BIGINT), 1.0
