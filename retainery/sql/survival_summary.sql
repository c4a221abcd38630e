-- Headline survival figures.
WITH survival AS (
  SELECT userid,
         CAST(CASE WHEN retention_1 = 0 THEN 1 WHEN retention_7 = 0 THEN 3 ELSE 7 END AS BIGINT) AS duration,
         CAST(CASE WHEN retention_1 = 1 AND retention_7 = 1 THEN 0 ELSE 1 END AS BIGINT) AS event
  FROM gate_players),
life AS (SELECT duration AS t, count(*) AS n_rows, count(*) FILTER (WHERE event = 1) AS d FROM survival GROUP BY duration),
risk AS (SELECT t, d, sum(n_rows) OVER (ORDER BY t DESC) AS n FROM life),
km AS (SELECT t, product(1.0 - CAST(d AS DOUBLE) / n) OVER (ORDER BY t) AS s FROM risk)
SELECT count(*) FILTER (WHERE event = 1) AS n_events,
       count(*) FILTER (WHERE event = 0) AS n_censored,
       count(*) FILTER (WHERE event = 1) / CAST(count(*) AS DOUBLE) AS event_rate,
       median(CAST(duration AS DOUBLE)) FILTER (WHERE event = 0) AS median_censored_duration,
       (SELECT min(t) FROM km WHERE s <= 0.5) AS median_survival_time,
       (SELECT s FROM km ORDER BY t DESC LIMIT 1) AS final_survival
FROM survival
