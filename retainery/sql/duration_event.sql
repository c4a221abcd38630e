-- Duration and event per player.
WITH survival AS (
  SELECT userid,
         CAST(CASE WHEN retention_1 = 0 THEN 1 WHEN retention_7 = 0 THEN 3 ELSE 7 END AS BIGINT) AS duration,
         CAST(CASE WHEN retention_1 = 1 AND retention_7 = 1 THEN 0 ELSE 1 END AS BIGINT) AS event
  FROM gate_players)
SELECT userid, duration, event FROM survival
